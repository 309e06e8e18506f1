"""Copy exported tables to a remote data warehouse."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from larder.operators.columns import conform_to_schema
from larder.warehouse.export import read_export
from larder.warehouse.settings import SOURCE_SCHEMAS, Warehouse, read_required_settings

_ENV_VARS = {
    "url": "LARDER_REMOTE_URL",
    "user": "LARDER_REMOTE_USER",
    "password": "LARDER_REMOTE_PASSWORD",
}
_FORMAT_ENV_VAR = "LARDER_REMOTE_FORMAT"
_OPTION_ENV_PREFIX = "LARDER_REMOTE_OPTION_"


@dataclass(frozen=True)
class Connection:
    """A Spark data source and its options, which are kept out of logs since they hold a password.

    JDBC works with any warehouse. For large tables, set ``format`` to the warehouse's native Spark
    connector to use bulk loading.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Self:
        extra_options = {
            name.removeprefix(_OPTION_ENV_PREFIX).lower(): value
            for name, value in environment.items()
            if name.startswith(_OPTION_ENV_PREFIX)
        }
        options = {**read_required_settings(_ENV_VARS, environment), **extra_options}
        return cls(environment.get(_FORMAT_ENV_VAR, "jdbc"), options)

    def row_count(self, spark: SparkSession, table: str) -> int:
        """Return a remote table's row count, pushing the count down to the warehouse."""
        reader = spark.read.format(self.format).options(**self.options)
        return int(
            reader.load(query=f"SELECT COUNT(*) AS row_total FROM {table}").first()[0]
        )

    def write(self, rows: DataFrame, table: str, replace: bool) -> None:
        """Write rows to a remote table from the executors, truncating it first if ``replace``.

        If Spark does not support truncating the target, it drops and recreates the table.
        """
        writer = rows.write.format(self.format).options(
            **{"truncate": "true", **self.options}
        )
        writer.save(mode="overwrite" if replace else "append", dbtable=table)


class IncompleteCopyError(RuntimeError):
    """The number of rows added to a remote table differs from the number sent."""


def run_push_job(
    warehouse: Warehouse, connection: Connection, replace: bool = False
) -> dict[str, int]:
    """Copy the current exports into the existing remote tables ``<database>.<schema>.<name>``.

    Each task commits independently, so a task retried after executor loss can write duplicates.
    Remote row counts are therefore validated. To fix a mismatch, rerun with ``replace``, which
    truncates each table first. Returns the number of rows copied to each table.
    """
    copied_counts = {}
    for name, schema in SOURCE_SCHEMAS.items():
        table = f"{warehouse.database}.{warehouse.schema}.{name}"
        df = conform_to_schema(read_export(warehouse, name), schema)
        initial_count = 0 if replace else connection.row_count(warehouse.spark, table)
        connection.write(df, table, replace)
        copied_counts[name] = (
            connection.row_count(warehouse.spark, table) - initial_count
        )
        if copied_counts[name] != (expected := df.count()):
            raise IncompleteCopyError(
                f"{table} gained {copied_counts[name]} rows instead of {expected}"
            )
    return copied_counts

"""Warehouse configuration: locations of the stage, source tables and models."""

import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from larder.operators.layout import Layout
from larder.session import create_scratch_folder
from larder.sources.catalog import publish_schema, require_identifier
from larder.sources.extracts import INGEST_SCHEMA
from larder.sources.tables import Table

# Schemas of the source tables, each loaded from the stage directory of the same name.
SOURCE_SCHEMAS = {
    "orders": "order_id string, order_placement_date date, customer_id string, "
    f"product_id string, order_qty double, {INGEST_SCHEMA}",
    "customers": f"customer_id string, customer_name string, city string, {INGEST_SCHEMA}, "
    "customer string, market string, platform string, channel string",
    "products": "product_code string, division string, category string, product string, "
    f"variant string, product_id string, {INGEST_SCHEMA}",
    "pricing": "product_id string, product_code string, price_inr double, year string",
}

STAGING = "staging"
MARTS = "marts"

_ENV_VARS = {
    "root": "LARDER_WAREHOUSE_ROOT",
    "database": "LARDER_WAREHOUSE_DATABASE",
    "schema": "LARDER_WAREHOUSE_SCHEMA",
    "stage": "LARDER_WAREHOUSE_STAGE",
}


class MissingSettingsError(LookupError):
    """Required environment variables are unset or empty."""


def read_required_settings(
    env_vars: Mapping[str, str], environment: Mapping[str, str]
) -> dict[str, str]:
    """Read settings from environment variables, reporting all missing variables in one error."""
    if missing := [name for name in env_vars.values() if not environment.get(name)]:
        raise MissingSettingsError(f"set {', '.join(missing)}")
    return {setting: environment[name] for setting, name in env_vars.items()}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored under ``root``.

    Spark's session catalog has a two-level namespace, so schemas are named ``<database>_<schema>``.

    Attributes:
        schema: the schema containing the source tables; models go in ``staging`` and ``marts``.
        stage: the name of the stage from which the tables are loaded.
        lasting: whether to register objects in catalog schemas rather than as temporary views.
    """

    spark: SparkSession
    root: str
    database: str = "analytics"
    schema: str = "raw"
    stage: str = "exports"
    lasting: bool = True

    def __post_init__(self) -> None:
        for field_name in ("database", "schema", "stage"):
            require_identifier(getattr(self, field_name), field_name)

    @classmethod
    def from_environment(
        cls, spark: SparkSession, environment: Mapping[str, str] = os.environ
    ) -> Self:
        return cls(spark, **read_required_settings(_ENV_VARS, environment))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, uniquely named warehouse scoped to the Spark application."""
        return cls(
            spark,
            create_scratch_folder(spark),
            f"scratch_{uuid.uuid4().hex[:12]}",
            lasting=False,
        )

    def staged_folder(self, name: str) -> str:
        return f"{self.root}/stages/{self.stage}/{name}"

    def export_archive(self, name: str) -> str:
        """Return the directory for a table's in-progress and archived exports."""
        return f"{self.root}/archives/{self.stage}/{name}"

    def catalog_name(self, schema: str, name: str) -> str:
        return f"{self.database}_{schema}{'.' if self.lasting else '_'}{name}"

    def create_namespace(self, schema: str) -> None:
        if self.lasting:
            namespace = f"{self.database}_{schema}"
            publish_schema(self.spark, namespace, f"{self.root}/catalog/{namespace}")

    def table(self, schema: str, name: str, layout: Layout = Layout()) -> Table:
        path = f"{self._folder(schema)}/{require_identifier(name, 'table')}"
        return Table(self.spark, path, self.catalog_name(schema, name), layout)

    def source(self, name: str) -> Table:
        """Return the named source table."""
        return self.table(self.schema, name)

    def _folder(self, schema: str) -> str:
        return f"{self.root}/databases/{self.database}/{schema}"

"""Registration of tables and views in the Spark catalog for SQL users."""

import posixpath
import re
import zlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from larder.functions.text import quoted
from larder.operators.layout import MONTH_COLUMN
from larder.sources.files import Location, build_glob_pattern, literal_path
from larder.sources.tables import Table

_VERSIONED_NAME_PATTERN = r"\w+__v\d+_[0-9a-f]{8}\b"


class InvalidNameError(ValueError):
    """Raised when a name is not safe to use as a SQL identifier or folder name."""


def is_identifier(name: str) -> bool:
    """Return whether a name is safe to use as both a SQL identifier and a folder name."""
    return re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name) is not None


def require_identifier(name: str, object_type: str) -> str:
    """Return ``name`` if valid, or raise ``InvalidNameError`` mentioning ``object_type``."""
    if not is_identifier(name):
        rule = "a letter, then letters, digits or '_'"
        raise InvalidNameError(f"{object_type} name {name!r} must be {rule}")
    return name


def publish_schema(spark: SparkSession, name: str, folder: str) -> None:
    """Create a schema if it is missing. Dropping it deletes ``folder``, so store no data there."""
    location = str(Location(spark, folder)).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{location}'")


def publish_table(table: Table, name: str | None = None) -> None:
    """Let a catalog name, by default ``table.name``, show the table's current version.

    Each version is an external table of its own, and the name is a view that is switched to it in
    one step. Readers thus never miss the name, nor keep a cached list of old files. A table that is
    filed by month also gets ``<name>_by_month``, which shows the partition column.

    A name without a schema becomes a temporary view. One that belongs to something else is refused.
    """
    name = name or table.name
    spark = table.spark
    snapshot = table.snapshot()
    if "." not in name:
        table.read().createOrReplaceTempView(name)
        return
    schema_name, _, table_name = name.rpartition(".")
    snapshot_hash = zlib.crc32(f"{table.path} {snapshot.published_at}".encode())
    versioned_name = f"{table_name}__v{snapshot.version}_{snapshot_hash:08x}".lower()
    published_name = _get_published_version(spark, name)
    if snapshot.schema is None:
        for view in (name, f"{name}_by_month") if published_name else ():
            spark.sql(f"DROP VIEW IF EXISTS {view}")
    elif published_name != versioned_name:
        source = f"{schema_name}.{versioned_name}"
        if not spark.catalog.tableExists(source):
            read_schema, options = table.scan_settings(snapshot)
            options = options or {"recursiveFileLookup": "true"}
            spark.catalog.createTable(
                source, _location(table), "parquet", read_schema, **options
            )
        if snapshot.layout.month_of:
            source = f"{source} WHERE {MONTH_COLUMN} = {snapshot.layout.month_sql()}"
            publish_view(spark, f"{name}_by_month", source, ["*"])
        publish_view(spark, name, source, [*map(quoted, snapshot.schema.names)])
        for row in spark.sql(
            f"SHOW TABLES IN {schema_name} LIKE '{table_name}__v*'"
        ).collect():
            if row.tableName not in (published_name, versioned_name) and re.search(
                _VERSIONED_NAME_PATTERN, row.tableName
            ):
                spark.sql(f"DROP TABLE {schema_name}.{row.tableName}")


def publish_view(
    spark: SparkSession, name: str, source: str, columns: Sequence[str]
) -> None:
    """Create or replace a view of the given columns. An unqualified name makes it temporary."""
    if "." not in name:
        command = "CREATE OR REPLACE TEMPORARY"
    else:
        command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS SELECT {', '.join(columns)} FROM {source}")


def _get_published_version(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    (ddl,) = spark.sql(f"SHOW CREATE TABLE {name}").first()
    if version_match := re.search(_VERSIONED_NAME_PATTERN, ddl):
        return version_match[0]
    raise FileExistsError(f"{name} exists and is not the name of a stored table")


def _location(table: Table) -> str:
    """Return a single path or glob pattern matching exactly the table's current data folders."""
    paths = table.data_paths()
    if len(paths) == 1:
        return literal_path(paths[0])
    parent = posixpath.commonprefix(paths).rpartition("/")[0]
    return build_glob_pattern(
        parent, [path.removeprefix(f"{parent}/") for path in paths]
    )

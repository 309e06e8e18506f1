"""Export lakehouse tables to the warehouse stage."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lakehouse import Lakehouse
from larder.layers import Layers, open_layers
from larder.operators.profile import describe_tables
from larder.session import compressed_parquet_writer, run_concurrently
from larder.sources.files import Location, literal_path
from larder.warehouse.settings import SOURCE_SCHEMAS, Warehouse

_MARKER = "_EXPORT"


def run_export_job(lake: Lakehouse, warehouse: Warehouse) -> None:
    """Export silver orders, customers and products, and the parent company's yearly prices."""
    tables = (
        lake.silver_orders(),
        lake.silver_customers(),
        lake.silver_products(),
        lake.parent_prices(),
    )
    export(
        warehouse, {name: table.read() for name, table in zip(SOURCE_SCHEMAS, tables)}
    )


def export(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite each table's stage directory with plain Parquet files.

    Each export is written to a temporary directory and then renamed, so readers never see partial
    output. The previous export is archived. Raises ``FileExistsError`` if the stage directory is
    not empty and has no export marker.
    """

    def export_table(name: str, df: DataFrame) -> None:
        stage_dir = Location(warehouse.spark, warehouse.staged_folder(name))
        if stage_dir.child_names() and not (stage_dir / _MARKER).exists():
            raise FileExistsError(f"{stage_dir} holds files that are not an export")
        archive_dir = Location(warehouse.spark, warehouse.export_archive(name))
        export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        temp_dir = archive_dir / f"unfinished-{export_id}"
        compressed_parquet_writer(df).parquet(str(temp_dir))
        (temp_dir / _MARKER).write_text("")
        stage_dir.parent.make_folder()
        if stage_dir.exists():
            stage_dir.rename(archive_dir / f"until-{export_id}")
        temp_dir.rename(stage_dir)

    run_concurrently(
        warehouse.spark,
        [partial(export_table, name, df) for name, df in tables.items()],
    )


def read_export(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the Parquet files in a table's stage directory."""
    return warehouse.spark.read.parquet(literal_path(warehouse.staged_folder(name)))


def build_warehouse_sources(layers: Layers) -> dict[str, DataFrame]:
    """Return the lakehouse source DataFrames, keyed by warehouse table name."""
    return {
        "orders": layers.silver_orders,
        "customers": layers.silver_customers,
        "products": layers.silver_products,
        "pricing": layers.yearly_prices,
    }


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four source tables, read them back and return row and null counts per column."""
    warehouse = Warehouse.scratch(spark)
    export(warehouse, build_warehouse_sources(open_layers(spark, data_dir)))
    profile_df = describe_tables(
        {name: read_export(warehouse, name) for name in SOURCE_SCHEMAS}
    )
    return profile_df.select(
        F.col("table_name").alias("folder"), "column_name", "row_count", "null_count"
    )

"""Build the star schema: staging views over the source tables, and marts over the views."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lakehouse import BY_MONTH_AS_COMPUTED
from larder.layers import open_layers
from larder.operators.columns import conform_to_schema, union_all
from larder.operators.layout import Layout
from larder.plans.marts import STAGED_COLUMNS, build_dimension, build_fact
from larder.session import run_concurrently, override_task_sizes
from larder.sources.catalog import publish_table, publish_view
from larder.sources.tables import Table
from larder.warehouse.export import build_warehouse_sources
from larder.warehouse.settings import MARTS, SOURCE_SCHEMAS, STAGING, Warehouse


@dataclass(frozen=True)
class Mart:
    """A mart definition: ``build`` is applied to the staging views of the sources in ``reads``."""

    reads: tuple[str, ...]
    build: Callable[..., DataFrame]
    layout: Layout = Layout()


FACT_TABLE = "mart_fact_orders"
MART_MODELS = {
    "dim_customers": Mart(("customers",), build_dimension),
    "dim_products": Mart(("products",), build_dimension),
    FACT_TABLE: Mart(("orders", "pricing"), build_fact, BY_MONTH_AS_COMPUTED),
}


def build_models(warehouse: Warehouse) -> None:
    """Publish the staging views over the source tables, then rebuild the marts from them."""
    build_marts(warehouse, publish_staging(warehouse), MART_MODELS)


def publish_models(warehouse: Warehouse) -> None:
    """Register models built in an earlier session, for use with non-persistent catalogs."""
    publish_staging(warehouse)
    warehouse.create_namespace(MARTS)
    for name in MART_MODELS:
        publish_table(mart_table(warehouse, name))


def staging_view_name(warehouse: Warehouse, source: str) -> str:
    """Return the catalog name of a source's staging view."""
    return warehouse.catalog_name(STAGING, f"stg_{source}")


def mart_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(MARTS, name, MART_MODELS[name].layout)


def publish_staging(warehouse: Warehouse) -> dict[str, str]:
    """Register the source tables and their staging views, and return the view names by source."""
    warehouse.create_namespace(warehouse.schema)
    warehouse.create_namespace(STAGING)
    views = {name: staging_view_name(warehouse, name) for name in SOURCE_SCHEMAS}
    for name, view in views.items():
        source_table = warehouse.source(name)
        publish_table(source_table)
        publish_view(warehouse.spark, view, source_table.name, STAGED_COLUMNS[name])
    return views


def publish_temp_staging(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> dict[str, str]:
    """Like :func:`publish_staging`, but over DataFrames, skipping the export and the load.

    The views are temporary and scoped to the session.
    """
    views = {
        name: staging_view_name(warehouse, name).replace(".", "_") for name in sources
    }
    for name, view in views.items():
        source_view = warehouse.source(name).name.replace(".", "_")
        sources[name].createOrReplaceTempView(source_view)
        publish_view(warehouse.spark, view, source_view, STAGED_COLUMNS[name])
    return views


def build_marts(
    warehouse: Warehouse, views: Mapping[str, str], names: Iterable[str]
) -> None:
    """Rebuild the named marts from the staging views and register them in the catalog.

    Task input size is capped because each task sorts its fact rows by month.
    """

    def build_mart(name: str) -> None:
        mart = MART_MODELS[name]
        table = mart_table(warehouse, name)
        table.overwrite(
            mart.build(*[warehouse.spark.table(views[source]) for source in mart.reads])
        )
        publish_table(table)

    warehouse.create_namespace(MARTS)
    with override_task_sizes(warehouse.spark):
        run_concurrently(warehouse.spark, [partial(build_mart, name) for name in names])


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return one row per model with its column names and row count, read through the catalog."""
    views = [(f"stg_{name}", STAGING, "view") for name in SOURCE_SCHEMAS]
    tables = [(name, MARTS, "table") for name in MART_MODELS]

    def describe_model(name: str, layer: str, materialization: str) -> DataFrame:
        df = warehouse.spark.table(warehouse.catalog_name(layer, name))
        return df.select(
            F.lit(name).alias("model"),
            F.lit(layer).alias("layer"),
            F.lit(materialization).alias("materialized"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    return union_all(describe_model(*model) for model in [*views, *tables])


def build_scratch_mart(spark: SparkSession, name: str, **sources: DataFrame) -> Table:
    """Build one mart in a scratch warehouse directly from its source DataFrames."""
    warehouse = Warehouse.scratch(spark)
    build_marts(warehouse, publish_temp_staging(warehouse, sources), [name])
    return mart_table(warehouse, name)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    customers = open_layers(spark, data_dir).silver_customers
    return build_scratch_mart(spark, "dim_customers", customers=customers).read()


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension."""
    products = open_layers(spark, data_dir).silver_products
    return build_scratch_mart(spark, "dim_products", products=products).read()


def mart_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per order line, with its yearly price and revenue."""
    layers = open_layers(spark, data_dir)
    fact = build_scratch_mart(
        spark, FACT_TABLE, orders=layers.silver_orders, pricing=layers.yearly_prices
    )
    return fact.read()


def warehouse_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a scratch warehouse, build all seven models and return a summary of each."""
    warehouse = Warehouse.scratch(spark)
    write_tasks = [
        partial(
            warehouse.source(name).overwrite,
            conform_to_schema(df, SOURCE_SCHEMAS[name]),
        )
        for name, df in build_warehouse_sources(open_layers(spark, data_dir)).items()
    ]
    run_concurrently(spark, write_tasks)
    build_models(warehouse)
    return describe_models(warehouse)

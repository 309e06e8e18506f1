"""Rebuild all tables derived from the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.dimensions import refresh_silver_customers, refresh_silver_products
from larder.jobs.gold import run_gold_job, run_gold_lines_job
from larder.jobs.orders import refresh_silver_orders
from larder.jobs.pricing import refresh_silver_prices, refresh_yearly_prices
from larder.lakehouse import BRONZE_EXTRACTS, ORDERS, Lakehouse
from larder.operators.profile import count_table_rows
from larder.session import run_concurrently
from larder.sources.tables import Table
from larder.warehouse.checks import report_table
from larder.warehouse.models import MART_MODELS, mart_table, staging_view_name
from larder.warehouse.refresh import run_refresh
from larder.warehouse.settings import SOURCE_SCHEMAS, Warehouse


def run_rebuild(lake: Lakehouse, warehouse: Warehouse) -> None:
    """Drop the derived tables and rebuild them from bronze, leaving bronze unchanged.

    Every rebuild starts from scratch, so an interrupted run is safe to retry. The parent company's
    price table is not derived, so it is only upserted into. The data quality report is stored in
    the marts schema; failed checks do not fail the rebuild.
    """

    def refresh_products_and_prices() -> None:
        refresh_silver_products(lake)
        refresh_silver_prices(lake)
        refresh_yearly_prices(lake)

    def refresh_gold() -> None:
        run_gold_job(lake)
        if has_gold_lines:
            run_gold_lines_job(lake)

    has_gold_lines = lake.gold_lines().version > 0
    source_tables = [warehouse.source(name) for name in SOURCE_SCHEMAS]
    other_tables = [lake.price_history(), lake.gold_lines(), report_table(warehouse)]
    for table in [
        *_get_tables_to_reconcile(lake, warehouse).values(),
        *source_tables,
        *other_tables,
    ]:
        table.drop()
    silver_tasks = [
        lambda: refresh_silver_orders(lake),
        lambda: refresh_silver_customers(lake),
        refresh_products_and_prices,
    ]
    run_concurrently(lake.spark, silver_tasks)
    run_concurrently(lake.spark, [refresh_gold, lambda: run_refresh(lake, warehouse)])


def reconcile_counts(lake: Lakehouse, warehouse: Warehouse) -> DataFrame:
    """Return row counts from bronze to the marts. No order line should be lost after silver."""
    return count_table_rows(
        {
            "bronze_orders": lake.bronze(ORDERS).read(),
            **{
                name: table.read()
                for name, table in _get_tables_to_reconcile(lake, warehouse).items()
            },
            "stg_orders": lake.spark.table(staging_view_name(warehouse, "orders")),
        }
    )


def _get_tables_to_reconcile(lake: Lakehouse, warehouse: Warehouse) -> dict[str, Table]:
    return {
        "silver_orders": lake.silver_orders(),
        "orders_quarantine": lake.quarantine(),
        "silver_customers": lake.silver_customers(),
        "silver_products": lake.silver_products(),
        "silver_prices": lake.silver_prices(),
        "yearly_prices": lake.yearly_prices(),
        "gold_fact_orders": lake.gold_orders(),
        "warehouse_orders": warehouse.source("orders"),
        **{name: mart_table(warehouse, name) for name in MART_MODELS},
    }


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the extracts and return the row count of each table."""
    lake = Lakehouse.scratch(spark).adopt_extracts(data_dir, *BRONZE_EXTRACTS)
    warehouse = Warehouse.scratch(spark)
    run_rebuild(lake, warehouse)
    return reconcile_counts(lake, warehouse)

"""Jobs for the denormalized gold fact tables, and the nightly pipeline that feeds them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.dimensions import refresh_silver_customers, refresh_silver_products
from larder.jobs.incremental import plan_refresh
from larder.jobs.orders import refresh_silver_orders, run_orders_job
from larder.lakehouse import (
    BY_DATE_AND_CUSTOMER,
    CITY_FIXES,
    CUSTOMERS,
    MAX_WRITES_PER_MONTH,
    ORDERS,
    PRODUCTS,
    Lakehouse,
)
from larder.layers import open_layers
from larder.operators.dedup import require_unique
from larder.operators.layout import ROWS_PER_FILE
from larder.plans.customers import clean_customers
from larder.plans.gold import (
    GOLD_COLUMNS,
    LINE_RANKING,
    recompute_stale_lines,
    wide_lines,
    wide_orders,
)
from larder.plans.orders import LINE_KEY, ORDER_KEY
from larder.plans.products import clean_products
from larder.session import materialize, run_concurrently
from larder.sources.extracts import REPLAY_CUTOFF, is_ingested_before
from larder.sources.tables import Table


def run_nightly(lake: Lakehouse, source: str = ORDERS) -> None:
    """Run the orders job and, only if it succeeds, the gold job.

    Each table tracks its own progress, so rerunning resumes an interrupted run.
    """
    run_orders_job(lake, source)
    run_gold_job(lake, source)


def refresh_gold_inputs(lake: Lakehouse) -> None:
    """Refresh gold's three upstream silver tables from bronze."""
    jobs = (refresh_silver_orders, refresh_silver_customers, refresh_silver_products)
    run_concurrently(lake.spark, [partial(job, lake) for job in jobs])


def run_gold_job(lake: Lakehouse, source: str = ORDERS) -> None:
    """Recompute changed orders and merge them, Z-ordered, into the order-grain fact table."""
    _refresh_fact(
        lake, source, lake.gold_orders(source), ORDER_KEY, wide_orders, LINE_RANKING
    )


def run_gold_lines_job(lake: Lakehouse, source: str = ORDERS) -> None:
    """Recompute changed lines and merge them into the line-grain fact table."""
    _refresh_fact(lake, source, lake.gold_lines(source), LINE_KEY, wide_lines)


def merge_gold_lines(
    gold: Table, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> None:
    """Merge silver lines into a line-grain fact table, raising on duplicate dimension keys."""
    _require_unique_dimensions(customers, products)
    gold.merge(wide_lines(orders, customers, products), LINE_KEY, known_unique=True)


def repair_gold_lines(
    gold: Table, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Update and return the stored lines with a late-arriving or changed customer or product."""
    _require_unique_dimensions(customers, products)
    repaired = materialize(recompute_stale_lines(gold.read(), customers, products))
    gold.merge(repaired.select(*GOLD_COLUMNS), LINE_KEY, known_unique=True)
    return repaired


def _refresh_fact(
    lake: Lakehouse,
    source: str,
    gold: Table,
    grain: Sequence[str],
    transform: Callable[..., DataFrame],
    rank_by: Sequence[str] = (),
) -> None:
    dimensions = {
        "customer_id": lake.silver_customers(),
        "product_id": lake.silver_products(),
    }
    if refresh := plan_refresh(
        gold, grain, lake.silver_orders(source), rank_by, **dimensions
    ):
        _require_unique_dimensions(*refresh.dimensions)
        refresh.write(transform(refresh.facts, *refresh.dimensions))
    gold.compact(MAX_WRITES_PER_MONTH)


def _require_unique_dimensions(customers: DataFrame, products: DataFrame) -> None:
    checks = [
        partial(require_unique, customers, ["customer_id"], "the customer dimension"),
        partial(require_unique, products, ["product_id"], "the product dimension"),
    ]
    run_concurrently(customers.sparkSession, checks)


def build_gold_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse and process the extracts through silver to gold."""
    lake = Lakehouse.scratch(spark)
    lake.adopt_extracts(data_dir, ORDERS, CUSTOMERS, CITY_FIXES, PRODUCTS)
    refresh_gold_inputs(lake)
    run_gold_job(lake)
    return lake


def gold_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table with one row per order and date."""
    return build_gold_lakehouse(spark, data_dir).gold_orders().read()


def gold_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table with one row per order line."""
    layers = open_layers(spark, data_dir)
    gold = Lakehouse.scratch(spark).gold_lines()
    merge_gold_lines(
        gold, layers.silver_orders, layers.silver_customers, layers.silver_products
    )
    return gold.read()


def late_dimension_repair(
    spark: SparkSession, data_dir: str, cutoff: str = REPLAY_CUTOFF
) -> DataFrame:
    """Return gold lines changed by customers and products ingested at or after ``cutoff``."""
    layers = open_layers(spark, data_dir)
    customers = layers.extract("raw_customers").filter(is_ingested_before(cutoff))
    products = layers.extract("raw_products").filter(is_ingested_before(cutoff))
    gold = Lakehouse.scratch(spark).gold_lines()
    merge_gold_lines(
        gold,
        layers.silver_orders,
        clean_customers(customers, layers.extract("city_fixes")),
        clean_products(products),
    )
    return repair_gold_lines(gold, layers.silver_customers, layers.silver_products)


def zorder_gold(spark: SparkSession, data_dir: str, min_files: int = 16) -> DataFrame:
    """Z-order the entire order-grain fact table and return each row with its ``data_file``."""
    layers = open_layers(spark, data_dir)
    orders = wide_orders(
        layers.silver_orders, layers.silver_customers, layers.silver_products
    )
    gold = Lakehouse.scratch(spark).table("gold", "fact_orders")
    gold.overwrite(orders)
    num_files = max(min_files, gold.read().count() // ROWS_PER_FILE)
    gold.optimize(BY_DATE_AND_CUSTOMER.zorder_by, num_files)
    return gold.read().select(
        *GOLD_COLUMNS, F.col("_metadata.file_path").alias("data_file")
    )

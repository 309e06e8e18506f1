"""Restate revenue after yearly prices change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.pricing import merge_yearly_prices
from larder.lakehouse import Lakehouse
from larder.layers import open_layers
from larder.plans.marts import with_revenue
from larder.plans.orders import LINE_KEY
from larder.session import materialize
from larder.sources.catalog import publish_table
from larder.sources.tables import Table
from larder.warehouse.models import FACT_TABLE, build_scratch_mart


def restate_revenue(fact: Table, yearly_prices: DataFrame) -> DataFrame:
    """Update the fact rows whose yearly price has changed, and return their old and new values.

    Only the affected month partitions are rewritten. Rows without a yearly price are unchanged.
    """
    fact_df = fact.read()
    previous_df = fact_df.withColumnsRenamed(
        {"price_inr": "old_price", "revenue": "old_revenue"}
    )
    new_price = F.col("price_inr")
    price_changed = new_price.isNotNull() & ~new_price.eqNullSafe(F.col("old_price"))
    restated_df = materialize(
        with_revenue(previous_df, yearly_prices).filter(price_changed)
    )
    fact.merge(restated_df.select(*fact_df.columns), LINE_KEY, known_unique=True)
    if fact.spark.catalog.tableExists(fact.name):
        publish_table(fact)
    return restated_df.select(
        *LINE_KEY,
        "order_qty",
        "old_price",
        new_price.alias("new_price"),
        "old_revenue",
        F.col("revenue").alias("new_revenue"),
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending batch of prices and return the fact rows whose price and revenue change."""
    layers = open_layers(spark, data_dir)
    prices = Lakehouse.scratch(spark).yearly_prices()
    merge_yearly_prices(prices, layers.silver_prices)
    fact = build_scratch_mart(
        spark, FACT_TABLE, orders=layers.silver_orders, pricing=prices.read()
    )
    merge_yearly_prices(prices, layers.next_silver_prices)
    return restate_revenue(fact, prices.read())

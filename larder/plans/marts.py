"""The star schema: staging projections, two dimensions and a narrow fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import year_text
from larder.operators.joins import join_dimension
from larder.plans.orders import ORDER_COLUMNS, ORDER_DATE
from larder.plans.prices import YEARLY_KEY

# Columns exposed to analysts per warehouse table, excluding ingestion metadata and constant labels.
STAGED_COLUMNS = {
    "orders": ORDER_COLUMNS,
    "customers": ("customer_id", "customer_name", "city", "market"),
    "products": (
        "product_id",
        "product_code",
        "product AS product_name",
        "category",
        "division",
    ),
    "pricing": ("product_id", "product_code", "year", "price_inr"),
}


def select_staging_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Select the staging columns of the given warehouse table."""
    return df.selectExpr(*STAGED_COLUMNS[table_name])


def build_dimension(staged_rows: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping conflicting rows for the data quality checks to report."""
    return staged_rows.distinct()


def line_revenue() -> Column:
    """Return an order line's quantity times its yearly price, unrounded."""
    return F.col("order_qty") * F.col("price_inr")


def with_revenue(order_lines: DataFrame, yearly_prices: DataFrame) -> DataFrame:
    """Join ``price_inr`` by product and year and add ``revenue``. Both are null if unmatched."""
    prices = yearly_prices.select(*YEARLY_KEY, "price_inr")
    priced_df = join_dimension(
        order_lines.withColumn("year", year_text(ORDER_DATE)), prices, YEARLY_KEY
    )
    return priced_df.withColumn("revenue", line_revenue()).drop("year")


def build_fact(orders: DataFrame, yearly_prices: DataFrame) -> DataFrame:
    """Build the fact table: one row per order line, with keys and measures only."""
    line_id = F.concat("order_id", F.lit("-"), "product_id").alias("order_line_id")
    priced_df = with_revenue(orders, yearly_prices)
    return priced_df.select(line_id, *ORDER_COLUMNS, "price_inr", "revenue")

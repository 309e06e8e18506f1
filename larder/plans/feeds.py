"""Transformations for the tables derived from the order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import year_text
from larder.functions.numbers import total
from larder.operators.joins import join_dimension
from larder.plans.gold import PRODUCT_DEFAULTS, with_customer_attributes
from larder.plans.marts import line_revenue
from larder.plans.orders import (
    ORDER_COLUMNS,
    ORDER_DATE,
    parse_orders,
    reject_counts,
    valid_rows,
)

_CUSTOMER_ATTRIBUTES = ("customer_name", "city")
_PRODUCT_ATTRIBUTES = ("product", "division")
_WINDOW_DAYS = 7


def build_priced_catalogue(products: DataFrame, yearly_prices: DataFrame) -> DataFrame:
    """Build one row per product with its attributes and a ``prices`` map keyed by year.

    Order lines then need only one join. A product has at most one price per year, so the map stays
    small.
    """
    prices_by_year = F.map_from_entries(F.collect_list(F.struct("year", "price_inr")))
    prices = yearly_prices.groupBy("product_id").agg(prices_by_year.alias("prices"))
    return products.select("product_id", *_PRODUCT_ATTRIBUTES).join(
        prices, "product_id", "full"
    )


def aggregate_daily_totals(order_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by order date and division."""
    priced_df = _join_catalogue(order_lines, catalogue)
    return priced_df.groupBy(ORDER_DATE, "division").agg(
        F.count("*").alias("line_count"),
        F.sum("order_qty").alias("units"),
        total("revenue").alias("revenue"),
    )


def feed_rows(
    bronze: DataFrame, customers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Enrich valid order rows for the live feed. Rows with no matching lookup entry are kept."""
    enriched_df = with_customer_attributes(
        valid_rows(bronze), customers, *_CUSTOMER_ATTRIBUTES
    )
    enrichment_columns = (
        *_CUSTOMER_ATTRIBUTES,
        *_PRODUCT_ATTRIBUTES,
        "price_inr",
        "revenue",
    )
    return _join_catalogue(enriched_df, catalogue).select(
        *ORDER_COLUMNS, "read_timestamp", *enrichment_columns
    )


def _join_catalogue(order_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    defaults = {name: PRODUCT_DEFAULTS[name] for name in _PRODUCT_ATTRIBUTES}
    return (
        join_dimension(order_lines, catalogue, ["product_id"], defaults)
        .withColumn("price_inr", F.try_element_at("prices", year_text(ORDER_DATE)))
        .withColumn("revenue", line_revenue())
    )


def aggregate_daily_rejects(bronze: DataFrame) -> DataFrame:
    """Count total, dropped and invalid rows per ingestion date."""
    grouped_by_day = parse_orders(bronze).groupBy(
        F.to_date("read_timestamp").alias("day")
    )
    return grouped_by_day.agg(*reject_counts())


def aggregate_sliding_weeks(daily_rejects: DataFrame) -> DataFrame:
    """Sum :func:`aggregate_daily_rejects` over 7-day sliding windows starting at each midnight."""
    count_columns = ("row_count", "dropped_rows", "invalid_rows")
    window_starts = F.explode(F.sequence(F.date_sub("day", _WINDOW_DAYS - 1), "day"))
    grouped_by_window = daily_rejects.withColumn("first_day", window_starts).groupBy(
        "first_day"
    )
    return grouped_by_window.agg(
        *[F.sum(name).alias(name) for name in count_columns]
    ).select(
        F.col("first_day").cast("timestamp_ntz").alias("window_start"),
        F.date_add("first_day", _WINDOW_DAYS).cast("timestamp_ntz").alias("window_end"),
        *count_columns,
        F.expr("(dropped_rows + invalid_rows) / row_count").alias("reject_share"),
    )

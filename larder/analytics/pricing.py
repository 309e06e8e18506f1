"""List price history and price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.audits.prices import find_spikes
from larder.layers import open_layers
from larder.operators.joins import as_of_join, join_dimension
from larder.operators.periods import build_validity_periods
from larder.plans.gold import with_product_attributes
from larder.plans.orders import LINE_KEY, ORDER_DATE
from larder.plans.prices import build_list_price_history
from larder.session import materialize


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity periods for each product's price."""
    periods = build_validity_periods(
        build_list_price_history(prices), ["product_id"], "price_date", ["gross_price"]
    )
    previous_price = F.col("previous.gross_price").alias("previous_price")
    return periods.select(
        "product_id", "valid_from", "valid_to", "gross_price", previous_price
    )


def revalue_lines(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Reprice each fact row as of its order date, alongside its revenue at the yearly price."""
    return as_of_join(
        fact, build_list_price_history(prices), ["product_id"], ORDER_DATE, "price_date"
    ).select(
        *LINE_KEY,
        "order_qty",
        "price_date",
        "gross_price",
        (F.col("order_qty") * F.col("gross_price")).alias("revenue"),
        F.col("revenue").alias("yearly_revenue"),
    )


def estimate_elasticity(
    lines: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Regress log quantity on log price per division, with product fixed effects.

    The least-squares slope is a ratio of summed within-product moments, so it needs only two
    aggregations and no matrix operations. Order lines priced at a spike are excluded.
    """
    prices = materialize(prices.select("product_id", "month", "gross_price"))
    spikes = (
        find_spikes(prices).select("product_id", "gross_price", "direction").distinct()
    )
    flagged_prices = join_dimension(
        build_list_price_history(prices), spikes, ["product_id", "gross_price"]
    )
    priced_lines = as_of_join(
        lines, flagged_prices, ["product_id"], ORDER_DATE, "price_date"
    )
    valid_lines = priced_lines.filter("gross_price IS NOT NULL AND direction IS NULL")
    log_quantity = F.log("order_qty")
    log_price = F.log("gross_price")
    product_stats = valid_lines.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.regr_sxy(log_quantity, log_price).alias("sxy"),
        F.regr_sxx(log_quantity, log_price).alias("sxx"),
        (F.min("gross_price") < F.max("gross_price")).alias("varies"),
    )
    sxy, sxx = (
        F.sum(F.when(F.col("varies"), F.col(moment))) for moment in ("sxy", "sxx")
    )
    return (
        with_product_attributes(product_stats, products, "division")
        .groupBy("division")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("product_count"),
            F.try_divide(sxy, sxx).alias("elasticity"),
        )
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly price history as validity periods per product."""
    return build_price_periods(open_layers(spark, data_dir).silver_prices)


def revenue_at_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's revenue at both the order-date price and the yearly price."""
    layers = open_layers(spark, data_dir)
    return revalue_lines(layers.mart_fact_orders, layers.silver_prices)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price elasticity per division: the percent change in quantity for a 1% price rise."""
    layers = open_layers(spark, data_dir)
    return estimate_elasticity(
        layers.silver_orders, layers.silver_prices, layers.silver_products
    )

"""Audits of price coverage for order lines, and of price outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import year_text
from larder.layers import open_layers
from larder.operators.joins import join_dimension
from larder.operators.ranking import exact_median
from larder.plans.marts import build_fact
from larder.plans.orders import LINE_KEY, ORDER_DATE
from larder.plans.prices import YEARLY_KEY


def compute_match_rate(fact: DataFrame) -> DataFrame:
    """Return one row with the total line count, priced line count and match percentage."""
    line_count = F.count("*")
    priced_count = F.count("price_inr")
    # Use decimals because doubles would round some exact halves in the wrong direction.
    percent = F.round(
        F.try_divide(priced_count.cast("decimal(20, 0)") * 100, line_count), 1
    )
    return fact.agg(
        line_count.alias("total_orders"),
        priced_count.alias("orders_with_price"),
        percent.cast("double").alias("match_rate_pct"),
    )


def compute_yearly_coverage(lines: DataFrame, yearly_prices: DataFrame) -> DataFrame:
    """Count the products that are priced, ordered, and ordered without a price in each year."""
    joined = _count_lines_per_product_year(lines).join(
        yearly_prices, list(YEARLY_KEY), "full"
    )
    coverage = joined.groupBy("year").agg(
        F.count("price_inr").alias("priced_products"),
        F.count_distinct("product_code").alias("product_codes"),
        F.count("line_count").alias("ordered_products"),
        F.count_if(F.isnull("price_inr")).alias("unpriced_products"),
    )
    year_window = Window.orderBy(F.col("year").cast("int"))
    return coverage.select(F.row_number().over(year_window).alias("position"), "*")


def diagnose_price_join(
    lines: DataFrame, yearly_prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the matched price keys, or why none matched, for each ordered product and year."""
    prices = yearly_prices.select(*YEARLY_KEY, "price_inr")
    known_products = products.select("product_id", F.lit(True).alias("is_known"))
    priced_products = prices.select(
        "product_id", F.lit(True).alias("has_prices")
    ).distinct()
    joined = join_dimension(_count_lines_per_product_year(lines), prices, YEARLY_KEY)
    joined = join_dimension(
        join_dimension(joined, known_products, ["product_id"]),
        priced_products,
        ["product_id"],
    )
    price = F.col("price_inr")
    outcome = (
        F.when(price > 0, "priced")
        .when(price == 0, "zero_price")
        .when(F.isnull("is_known"), "unknown_product")
        .when(F.col("has_prices"), "other_years_only")
        .otherwise("never_priced")
    )
    return joined.select(
        "product_id",
        F.col("year").alias("order_year"),
        F.when(price.isNotNull(), F.col("product_id")).alias("pricing_product_id"),
        F.when(price.isNotNull(), F.col("year")).alias("pricing_year"),
        "price_inr",
        "line_count",
        outcome.alias("outcome"),
    )


def find_spikes(prices: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return positive prices more than ``factor`` times above or below their product's median."""
    positive_prices = prices.filter("gross_price > 0").select(
        "product_id", "month", "gross_price"
    )
    medians = exact_median(positive_prices, ["product_id"], "gross_price")
    price = F.col("gross_price")
    median = F.col("median")
    direction = F.when(price > factor * median, "high").when(
        median > factor * price, "low"
    )
    return (
        join_dimension(positive_prices, medians, ["product_id"], how="inner")
        .select(
            *positive_prices.columns,
            median.alias("median_price"),
            direction.alias("direction")
        )
        .filter(F.col("direction").isNotNull())
        .distinct()
    )


def _count_lines_per_product_year(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("product_id", year_text(ORDER_DATE).alias("year"))
    return grouped.agg(F.count("*").alias("line_count"))


def price_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of fact lines that found a price."""
    return compute_match_rate(open_layers(spark, data_dir).mart_fact_orders)


def price_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price coverage of ordered products for each year that has prices or orders."""
    layers = open_layers(spark, data_dir)
    return compute_yearly_coverage(layers.silver_orders, layers.yearly_prices)


def price_join_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order and yearly price join keys, with the reason for each unmatched key."""
    layers = open_layers(spark, data_dir)
    return diagnose_price_join(
        layers.silver_orders, layers.yearly_prices, layers.silver_products
    )


def price_spikes(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Return price outliers that pass validation but would distort revenue."""
    return find_spikes(open_layers(spark, data_dir).silver_prices, factor)


def fact_preview(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return a deterministic preview of the fact table: its first rows ordered by key."""
    layers = open_layers(spark, data_dir)
    # The price join neither adds nor removes lines, so the limit can be applied before it.
    first_lines = layers.silver_orders.orderBy(*LINE_KEY).limit(num_rows)
    return (
        build_fact(first_lines, layers.yearly_prices).orderBy(*LINE_KEY).limit(num_rows)
    )

"""Profile raw values that the cleaning rules reject, and suggest extensions to the rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import parse_date, strip_weekday
from larder.functions.text import shape_of
from larder.layers import open_layers
from larder.operators.columns import with_opaque_columns
from larder.operators.profile import infer_types, profile_text
from larder.plans.customers import CITIES, CITY_TYPOS
from larder.plans.orders import ORDER_COLUMNS, ORDER_DATE, ORDER_DATE_FORMATS
from larder.plans.prices import MONTH_FORMATS, PRICE_FILE_COLUMNS


def profile_unparseable_dates(
    bronze_orders: DataFrame, bronze_prices: DataFrame
) -> DataFrame:
    """Count unparseable order dates and price months by character pattern."""
    text = F.col("text")

    def count_unparsed_shapes(
        source: str, df: DataFrame, column: str, parsed_date: Column
    ) -> DataFrame:
        # Date strings have low cardinality, so aggregate first and parse each value only once.
        value_counts = df.groupBy(F.col(column).alias("text")).count()
        value_counts = with_opaque_columns(value_counts, date=parsed_date).filter(
            F.isnull("date")
        )
        return value_counts.groupBy(
            F.lit(source).alias("source"), shape_of(text).alias("shape")
        ).agg(F.sum("count").alias("row_count"), F.min(text).alias("example"))

    order_date = parse_date(strip_weekday(text), ORDER_DATE_FORMATS)
    return count_unparsed_shapes(
        "orders", bronze_orders, ORDER_DATE, order_date
    ).unionByName(
        count_unparsed_shapes(
            "prices", bronze_prices, "month", parse_date(text, MONTH_FORMATS)
        )
    )


def suggest_cities(bronze_customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return unrecognized cities with the closest valid city within ``max_edits``, if any."""
    unrecognized = (
        bronze_customers.filter(~F.col("city").isin(*CITIES, *CITY_TYPOS))
        .groupBy("city")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    normalized_city = F.lower(F.trim("city"))
    best_match = F.least(
        *[
            F.struct(
                F.levenshtein(normalized_city, F.lit(city.lower())).alias("distance"),
                F.lit(city).alias("suggested_city"),
            )
            for city in CITIES
        ]
    )
    return unrecognized.withColumn(
        "near", F.when(best_match["distance"] <= max_edits, best_match)
    ).select(*unrecognized.columns, "near.suggested_city", "near.distance")


def raw_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze order string columns: nulls, blanks, padding, distinct values and lengths."""
    return profile_text(open_layers(spark, data_dir).bronze_orders, ORDER_COLUMNS)


def unparsed_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patterns of unparseable dates to identify formats worth supporting."""
    layers = open_layers(spark, data_dir)
    return profile_unparseable_dates(
        layers.extract("raw_orders"), layers.extract("raw_prices")
    )


def city_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additions to the city typo mapping."""
    return suggest_cities(open_layers(spark, data_dir).extract("raw_customers"))


def price_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for pending price files to find those that force a column to string."""
    pending_prices = open_layers(spark, data_dir).next_bronze_prices
    return infer_types(pending_prices, PRICE_FILE_COLUMNS, "file_name")

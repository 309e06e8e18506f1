"""Cleaning rules for monthly list prices, and the yearly prices derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import parse_date, year_text
from larder.functions.numbers import magnitude
from larder.operators.columns import with_opaque_columns
from larder.operators.joins import join_dimension
from larder.sources.extracts import INGEST_COLUMNS

PRICE_FILE_COLUMNS = ("product_id", "month", "gross_price")
HISTORY_COLUMNS = ("product_id", "product_code", "month", "gross_price")
YEARLY_KEY = ("product_id", "year")

# Accepted date formats for the month column.
MONTH_FORMATS = ("yyyy/MM/dd", "dd/MM/yyyy", "yyyy-MM-dd", "dd-MM-yyyy")


def clean_prices(bronze_df: DataFrame, products: DataFrame) -> DataFrame:
    """Build silver prices: cast types, keep rows of known products and add the product code.

    A minus sign is treated as a typo and removed. An unparseable price becomes 0 and is flagged
    ``price_imputed`` to distinguish it from a free item. An unparseable month becomes null.
    """
    typed_df = with_opaque_columns(
        bronze_df.withColumn("product_id", F.col("product_id").cast("string")),
        month=parse_date(F.col("month"), MONTH_FORMATS),
        gross_price=magnitude(F.col("gross_price")),
    )
    product_codes = products.select("product_id", "product_code")
    return join_dimension(typed_df, product_codes, ["product_id"], how="inner").select(
        "product_id",
        "product_code",
        "month",
        F.coalesce("gross_price", F.lit(0.0)).alias("gross_price"),
        F.col("gross_price").isNull().alias("price_imputed"),
        *INGEST_COLUMNS,
    )


def select_yearly_prices(prices: DataFrame) -> DataFrame:
    """Return the latest non-zero price per product and year, or zero if all prices are zero."""
    yearly_price = F.max(F.struct(F.col("gross_price") > 0, "month", "gross_price"))[
        "gross_price"
    ]
    return (
        prices.filter(F.col("month").isNotNull())
        .groupBy("product_id", year_text("month").alias("year"))
        .agg(
            F.max("product_code").alias("product_code"), yearly_price.alias("price_inr")
        )
        .select("product_id", "product_code", "year", "price_inr")
    )


def price_per_date(prices: DataFrame) -> DataFrame:
    """Deduplicate prices by product and date, keeping the highest price."""
    return (
        prices.filter(F.col("month").isNotNull())
        .groupBy("product_id", "product_code", "month")
        .agg(F.max("gross_price").alias("gross_price"))
    )


def build_list_price_history(prices: DataFrame) -> DataFrame:
    """Return each product's list price by effective date, ignoring zero prices."""
    return (
        prices.filter(F.col("month").isNotNull() & (F.col("gross_price") > 0))
        .groupBy("product_id", F.col("month").alias("price_date"))
        .agg(F.max("gross_price").alias("gross_price"))
    )

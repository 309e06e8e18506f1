"""Parsing, validation and deduplication of bronze orders into silver and quarantined lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import parse_date, strip_weekday
from larder.functions.numbers import positive_number
from larder.functions.text import is_digits
from larder.operators.columns import with_opaque_columns
from larder.operators.dedup import latest_by_repartitioned

ORDER_DATE = "order_placement_date"
ORDER_COLUMNS = ("order_id", ORDER_DATE, "customer_id", "product_id", "order_qty")
ORDER_KEY = ("order_id", ORDER_DATE)
LINE_KEY = (*ORDER_KEY, "product_id")

# Accepted order date formats, applied after any leading weekday is removed.
ORDER_DATE_FORMATS = ("yyyy/MM/dd", "dd-MM-yyyy", "dd/MM/yyyy", "MMMM dd, yyyy")

# Deduplication keeps the version of a line that sorts highest by these columns. All rows of an
# ingestion run share one timestamp, so the remaining columns are deterministic tiebreakers.
VERSION_ORDER = (
    "read_timestamp",
    "file_name",
    "order_qty",
    "customer_id",
    "file_size",
    "promo_code",
)


def get_version_order(df: DataFrame) -> list[str]:
    """Return the ``VERSION_ORDER`` columns present in ``df``."""
    return [name for name in VERSION_ORDER if name in df.columns]


def parse_orders(
    bronze: DataFrame, date_formats: Sequence[str] = ORDER_DATE_FORMATS
) -> DataFrame:
    """Parse the date and quantity of every bronze row, setting invalid values to null."""
    return with_opaque_columns(
        bronze.withColumn(ORDER_DATE, strip_weekday(F.col(ORDER_DATE))),
        order_placement_date=parse_date(F.col(ORDER_DATE), date_formats),
        order_qty=positive_number(F.col("order_qty")),
    )


def reject_reason() -> Column:
    """Return the reason a parsed row is rejected from silver, or null if it is valid."""
    return (
        F.when(~is_digits(F.col("customer_id")), "bad_customer")
        .when(F.col(ORDER_DATE).isNull(), "bad_date")
        .when(F.col("order_id").isNull() | F.col("product_id").isNull(), "missing_key")
    )


def reject_counts() -> list[Column]:
    """Return count aggregates for parsed rows: total, dropped (bad quantity) and other invalid."""
    is_dropped = F.col("order_qty").isNull()
    return [
        F.count("*").alias("row_count"),
        F.count_if(is_dropped).alias("dropped_rows"),
        F.count_if(~is_dropped & reject_reason().isNotNull()).alias("invalid_rows"),
    ]


def parse_orders_with_quantity(bronze: DataFrame) -> DataFrame:
    """Return parsed rows with a positive quantity. Other rows are dropped, not quarantined."""
    return parse_orders(bronze).filter(F.col("order_qty").isNotNull())


def valid_rows(bronze: DataFrame) -> DataFrame:
    """Return all valid rows, including duplicates and superseded versions."""
    return parse_orders_with_quantity(bronze).filter(reject_reason().isNull())


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Build silver orders from the latest valid version of each order line."""
    return latest_by_repartitioned(
        bronze, LINE_KEY, get_version_order(bronze), valid_rows
    )


def validate_orders(bronze: DataFrame) -> DataFrame:
    """Return all line versions, with the ``_reason`` for :func:`split_valid_and_quarantined`."""
    return parse_orders_with_quantity(bronze).withColumn("_reason", reject_reason())


def validated_lines(bronze: DataFrame) -> DataFrame:
    """Return the latest valid and latest invalid version of each line, using a single shuffle.

    ``_reason`` is null for valid lines; :func:`split_valid_and_quarantined` splits on it.
    """

    def parse_with_validity_flag(df: DataFrame) -> DataFrame:
        return parse_orders_with_quantity(df).withColumn(
            "_is_valid", reject_reason().isNull()
        )

    latest_df = latest_by_repartitioned(
        bronze,
        [*LINE_KEY, "_is_valid"],
        get_version_order(bronze),
        parse_with_validity_flag,
    )
    reason = F.when(~F.col("_is_valid"), reject_reason())
    return latest_df.withColumn("_reason", reason).drop("_is_valid")


def split_valid_and_quarantined(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated lines into silver and quarantine DataFrames without dropping any rows.

    The quarantine has its own ``reason``, so a source column of that name is renamed to
    ``landed_reason`` there.
    """
    is_valid = F.col("_reason").isNull()
    quarantined_df = order_lines.filter(~is_valid).withColumnRenamed(
        "reason", "landed_reason"
    )
    return order_lines.filter(is_valid).drop(
        "_reason"
    ), quarantined_df.withColumnRenamed("_reason", "reason")


def distinct_orders(bronze: DataFrame) -> DataFrame:
    """Deduplicate the rows with a positive quantity and add an ``is_valid_customer`` flag.

    Rows are compared after parsing, so ``10`` duplicates ``10.0``. All corrected versions are kept.
    """

    # Use a string key, since grouping by a floating-point column would make Spark sort twice.
    def parse_with_quantity_key(df: DataFrame) -> DataFrame:
        return parse_orders_with_quantity(df).withColumn(
            "_qty_text", F.col("order_qty").cast("string")
        )

    keys = [*LINE_KEY, "customer_id", "_qty_text"]
    deduplicated_df = latest_by_repartitioned(
        bronze, keys, get_version_order(bronze), parse_with_quantity_key
    ).drop("_qty_text")
    return deduplicated_df.withColumn(
        "is_valid_customer", is_digits(F.col("customer_id"))
    )

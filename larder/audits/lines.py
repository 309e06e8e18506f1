"""Audits of order lines: corrections, recoverable rejects, gold exclusions and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import parse_date, strip_weekday
from larder.functions.text import trim_whitespace
from larder.layers import open_layers
from larder.operators.columns import with_opaque_columns
from larder.operators.dedup import latest_by_repartitioned, latest_by
from larder.operators.joins import join_dimension
from larder.operators.periods import build_validity_periods
from larder.operators.ranking import exact_median
from larder.plans.orders import (
    LINE_KEY,
    ORDER_COLUMNS,
    ORDER_DATE,
    ORDER_KEY,
    parse_orders_with_quantity,
    reject_reason,
    valid_rows,
    get_version_order,
)

# Unambiguous date formats that the standard cleaning rules reject.
LENIENT_DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "d-M-yyyy", "d/M/yyyy", "MMMM d, yyyy")
_TIME_SUFFIX_PATTERN = r"[ T][0-9]{1,2}(:[0-9]{2}){1,2}\z"


def find_corrections(bronze: DataFrame) -> DataFrame:
    """Return each change a later ingest run made to a valid line's customer or quantity."""
    dedup_key = [*LINE_KEY, "read_timestamp"]
    latest_per_run = latest_by_repartitioned(
        bronze, dedup_key, get_version_order(bronze), valid_rows
    )
    versions = build_validity_periods(
        latest_per_run, LINE_KEY, "read_timestamp", ["customer_id", "order_qty"]
    )
    return versions.filter("version > 1").select(
        *LINE_KEY,
        (F.col("version") - 1).alias("correction"),
        F.col("valid_from").alias("corrected_at"),
        F.col("previous.customer_id").alias("old_customer_id"),
        F.col("customer_id").alias("new_customer_id"),
        F.col("previous.order_qty").alias("old_qty"),
        F.col("order_qty").alias("new_qty"),
    )


def recover_lines(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return rejected lines that are missing from silver but valid under lenient parsing.

    Lenient parsing strips whitespace and time suffixes, and accepts ISO dates and missing leading
    zeros. The result has the silver columns plus the original rejection ``reason``.
    """
    rejected = (
        parse_orders_with_quantity(bronze.withColumn("_sent_date", F.col(ORDER_DATE)))
        .withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
    )
    date_text = F.regexp_replace(
        strip_weekday(trim_whitespace(F.col("_sent_date"))), _TIME_SUFFIX_PATTERN, ""
    )
    repaired = with_opaque_columns(
        rejected.withColumn(ORDER_DATE, date_text).drop("_sent_date"),
        order_placement_date=parse_date(F.col(ORDER_DATE), LENIENT_DATE_FORMATS),
        customer_id=trim_whitespace(F.col("customer_id")),
    )
    lines = latest_by(
        repaired.filter(reject_reason().isNull()), LINE_KEY, get_version_order(bronze)
    )
    return lines.join(silver, list(LINE_KEY), "left_anti").select(lines["*"])


def count_lines_excluded_from_gold(lines: DataFrame) -> DataFrame:
    """Compare monthly line and unit totals with gold, which keeps only one line per order."""
    orders = lines.groupBy(*ORDER_KEY).agg(
        F.count("*").alias("lines"),
        F.sum("order_qty").alias("units"),
        F.min_by("order_qty", "product_id").alias("gold_units"),
    )
    return orders.groupBy(F.trunc(ORDER_DATE, "month").alias("month")).agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("gold_lines"),
        F.sum("units").alias("units"),
        F.sum("gold_units").alias("gold_units"),
        (1 - F.sum("gold_units") / F.sum("units")).alias("lost_share"),
    )


def find_quantity_outliers(lines: DataFrame, factor: float = 20.0) -> DataFrame:
    """Return lines whose quantity exceeds ``factor`` times the median for their product."""
    medians = exact_median(lines, ["product_id"], "order_qty")
    with_median = join_dimension(lines, medians, ["product_id"], how="inner")
    outliers = with_median.filter(F.col("order_qty") > factor * F.col("median"))
    return outliers.select(*ORDER_COLUMNS, F.col("median").alias("median_qty"))


def order_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of line corrections; silver keeps only the latest version."""
    return find_corrections(open_layers(spark, data_dir).bronze_orders)


def recoverable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing from silver only because of whitespace or date formatting."""
    layers = open_layers(spark, data_dir)
    return recover_lines(layers.bronze_orders, layers.silver_orders)


def gold_grain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the order-grain gold table understates monthly units."""
    return count_lines_excluded_from_gold(open_layers(spark, data_dir).silver_orders)


def implausible_quantities(
    spark: SparkSession, data_dir: str, factor: float = 20.0
) -> DataFrame:
    """Return lines that pass validation but whose quantity is a likely data entry error."""
    return find_quantity_outliers(open_layers(spark, data_dir).silver_orders, factor)

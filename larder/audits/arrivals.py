"""Order ingestion audits: reconciliation, duplicate files, late data, volume and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import wide_hash
from larder.layers import open_layers
from larder.operators.joins import join_dimension
from larder.plans.orders import (
    LINE_KEY,
    ORDER_COLUMNS,
    ORDER_DATE,
    parse_orders,
    reject_counts,
    valid_rows,
    validated_lines,
)
from larder.sources.csv_files import parse_header_names


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Count the rows dropped, superseded, quarantined or loaded to silver per source file."""
    input_counts = parse_orders(bronze).groupBy("file_name").agg(*reject_counts())
    deduped_by_file = validated_lines(bronze).groupBy("file_name")
    output_counts = deduped_by_file.agg(
        F.count_if(F.isnull("_reason")).alias("silver_rows"),
        F.count("_reason").alias("quarantined_rows"),
    )
    return join_dimension(
        input_counts,
        output_counts,
        ["file_name"],
        {"silver_rows": 0, "quarantined_rows": 0},
    ).selectExpr(
        "file_name",
        "row_count AS raw_rows",
        "dropped_rows",
        "silver_rows",
        "row_count - dropped_rows - invalid_rows - silver_rows AS superseded_rows",
        "quarantined_rows",
        "invalid_rows - quarantined_rows AS superseded_invalid_rows",
    )


def find_redeliveries(
    bronze: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Find files that contain the same multiset of rows as a previously ingested file.

    A file's fingerprint is its row count and the sums of two independent row hashes. Sums are
    order-independent and support partial aggregation, so only per-file aggregates are shuffled.
    """
    hashes = wide_hash(*map(F.col, columns))
    files = bronze.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.array(*[F.sum(value.cast("decimal(20, 0)")) for value in hashes]).alias(
            "fingerprint"
        ),
        F.min("read_timestamp").alias("first_read"),
    )
    content_key = ["row_count", "fingerprint"]
    originals = files.groupBy(*content_key).agg(
        F.min(F.struct("first_read", "file_name"))["file_name"].alias("original_file")
    )
    duplicates = join_dimension(files, originals, content_key).filter(
        "file_name != original_file"
    )
    return duplicates.select("file_name", "original_file", "row_count")


def compute_arrival_delays(
    bronze: DataFrame, late_days: int = 1, very_late_days: int = 7
) -> DataFrame:
    """Compute first-arrival and redelivery delays of valid order lines per order month."""
    versions = valid_rows(bronze).groupBy(*LINE_KEY)
    lines = versions.agg(
        F.min("read_timestamp").alias("first_read"),
        F.max("read_timestamp").alias("last_read"),
    )
    delay = F.date_diff("first_read", ORDER_DATE)
    return lines.groupBy(F.trunc(ORDER_DATE, "month").alias("order_month")).agg(
        F.count("*").alias("line_count"),
        F.count_if(delay > late_days).alias("late_lines"),
        F.count_if(delay > very_late_days).alias("very_late_lines"),
        F.max(delay).alias("max_delay_days"),
        F.count_if(F.col("last_read") > F.col("first_read")).alias("resent_lines"),
        F.max(F.date_diff("last_read", ORDER_DATE)).alias("max_settle_days"),
    )


def check_daily_volume(
    bronze: DataFrame, lookback_weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Count the files and rows ingested per day and flag anomalies in ``volume``.

    The baseline, ``usual_rows``, is the mean for the same weekday over the previous
    ``lookback_weeks``. A day is ``high`` or ``low`` if it differs from the baseline by a ratio
    greater than ``factor``, and ``missing`` if no rows arrived.
    """
    daily_counts = bronze.groupBy(F.to_date("read_timestamp").alias("seen_on")).agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count("*").alias("row_count"),
    )
    # The data is now one row per day. Expand each row to fill the date gap that follows it.
    span_end = F.coalesce(
        F.date_sub(F.lead("seen_on").over(Window.orderBy("seen_on")), 1), "seen_on"
    )
    spans = daily_counts.withColumn("until", span_end)
    date_spine = spans.withColumn("day", F.explode(F.sequence("seen_on", "until")))
    counts = [
        F.when(F.col("day") == F.col("seen_on"), F.col(name)).otherwise(0).alias(name)
        for name in ("file_count", "row_count")
    ]
    baseline_window = (
        Window.partitionBy(F.weekday("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    volume_status = (
        F.when(row_count == 0, "missing")
        .when(row_count > factor * baseline, "high")
        .when(baseline > factor * row_count, "low")
        .otherwise("usual")
    )
    return (
        date_spine.select("day", *counts)
        .withColumn("usual_rows", F.avg(row_count).over(baseline_window))
        .withColumn("volume", volume_status)
    )


def detect_header_drift(
    headers: DataFrame, expected_columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Report when and at which positions each column appears in file headers, flagging new ones."""
    header_columns = F.posexplode(parse_header_names(F.col("header"))).alias(
        "index", "column_name"
    )
    return (
        headers.select("file_name", "modified_at", header_columns)
        .filter(F.col("column_name") != "")
        .groupBy("column_name")
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.min(F.struct("modified_at", "file_name"))["file_name"].alias(
                "first_file"
            ),
            (F.min("index") + 1).alias("min_position"),
            (F.max("index") + 1).alias("max_position"),
            (~F.col("column_name").isin(*expected_columns)).alias("is_new"),
        )
    )


def order_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze order row counts by source file and outcome."""
    return reconcile_row_counts(open_layers(spark, data_dir).bronze_orders)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order files redelivered under a new name, which filename-based tracking misses."""
    return find_redeliveries(open_layers(spark, data_dir).bronze_orders)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving lines per order month and how long each month keeps receiving data."""
    return compute_arrival_delays(open_layers(spark, data_dir).bronze_orders)


def feed_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order feed volume, flagging missing, unusually low and unusually high days."""
    return check_daily_volume(open_layers(spark, data_dir).bronze_orders)


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in landed order files: new columns, first-seen times and reordering."""
    return detect_header_drift(open_layers(spark, data_dir).order_headers)

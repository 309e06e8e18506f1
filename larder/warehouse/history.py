"""Query the load log for the load state and history of staged files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import total
from larder.sources.extracts import read_extract
from larder.warehouse.settings import SOURCE_SCHEMAS


def filter_loadable_files(listing: DataFrame) -> DataFrame:
    """Filter a stage listing to the source tables' Parquet files and add ``table_name``."""
    files = listing.withColumn("table_name", F.substring_index("file_path", "/", 1))
    return files.filter(
        F.col("table_name").isin(*SOURCE_SCHEMAS)
        & F.col("file_path").endswith(".parquet")
    )


def with_load_state(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Add each staged file's ``attempts``, ``state``, ``must_load`` and ``last_loaded_at``.

    The state is ``loaded`` or ``failed`` based on attempts matching the file's current checksum,
    ``changed`` if its path was only loaded with a different checksum, and ``new`` otherwise.
    """
    attempt_stats = load_log.groupBy(
        F.lower("table_name").alias("table_name"),
        "file_path",
        F.col("checksum").alias("tried_checksum"),
        "status",
    ).agg(F.count("*").alias("attempts"), F.max("loaded_at").alias("loaded_at"))
    checksum_matches = F.col("tried_checksum") == F.col("checksum")
    is_loaded = F.col("status") == "loaded"
    is_failed = F.col("status") == "failed"
    state = (
        F.when(F.bool_or(checksum_matches & is_loaded), "loaded")
        .when(F.bool_or(checksum_matches & is_failed), "failed")
        .when(F.bool_or(is_loaded), "changed")
        .otherwise("new")
    )
    return (
        files.join(attempt_stats, ["table_name", "file_path"], "left")
        .groupBy(*files.columns)
        .agg(
            total("attempts").alias("attempts"),
            state.alias("state"),
            (state != "loaded").alias("must_load"),
            F.max(F.when(is_loaded, F.col("loaded_at"))).alias("last_loaded_at"),
        )
    )


def within_hours(hours: int, now: Column) -> Column:
    """Return a predicate matching load attempts made at most ``hours`` before ``now``."""
    return F.col("loaded_at").between(now - F.make_dt_interval(hours=F.lit(hours)), now)


def get_recent_attempts(
    load_log: DataFrame, table: str, hours: int, now: Column
) -> DataFrame:
    """Return the load attempts for ``table`` (case-insensitive) in the ``hours`` up to ``now``."""
    return load_log.filter(
        (F.lower("table_name") == table.lower()) & within_hours(hours, now)
    )


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged Parquet file with its load state and whether it needs loading."""
    files = filter_loadable_files(read_extract(spark, data_dir, "staged_files"))
    files = files.select("file_path", "table_name", "file_size", "checksum")
    return with_load_state(files, read_extract(spark, data_dir, "load_log")).drop(
        "checksum"
    )


def load_history(
    spark: SparkSession, data_dir: str, now: str | None = None
) -> DataFrame:
    """Return the last six hours of load attempts for orders, flagging those in the last three.

    ``now`` is a UTC timestamp and defaults to the time of the latest attempt on any table.
    """
    load_log = read_extract(spark, data_dir, "load_log")
    as_of = (
        F.lit(now).cast("timestamp_ntz")
        if now
        else load_log.agg(F.max("loaded_at")).scalar()
    )
    return get_recent_attempts(load_log, "orders", 6, as_of).select(
        "load_id",
        "file_path",
        "loaded_at",
        "status",
        "row_count",
        "forced",
        "first_error",
        within_hours(3, as_of).alias("within_3_hours"),
    )

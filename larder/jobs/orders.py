"""Load order files from the landing zone into the silver and quarantine tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lakehouse import BY_ORDER_DATE, MAX_WRITES_PER_MONTH, ORDERS, Lakehouse
from larder.layers import open_layers
from larder.operators.joins import null_safe_join_condition
from larder.plans.orders import (
    LINE_KEY,
    ORDER_COLUMNS,
    clean_orders,
    distinct_orders,
    split_valid_and_quarantined,
    validate_orders,
    get_version_order,
)
from larder.session import cached, materialize, run_concurrently
from larder.sources.extracts import INGEST_COLUMNS, REPLAY_CUTOFF, is_ingested_before
from larder.sources.tables import Table
from larder.streaming.ingest import ingest_landing


def run_orders_job(
    lake: Lakehouse, source: str = ORDERS, max_files_per_batch: int | None = None
) -> None:
    """Ingest the source's newly landed files, then refresh silver and quarantine."""
    lake.publish()
    ingest_landing(
        lake.landing(source), lake.bronze(source), ORDER_COLUMNS, max_files_per_batch
    )
    refresh_silver_orders(lake, source)


def refresh_silver_orders(lake: Lakehouse, source: str = ORDERS) -> None:
    """Upsert the bronze rows added since the last run into silver and quarantine.

    Each table records the last bronze version it processed, so reads are incremental and a run
    interrupted between the two merges is completed by the next. An incoming row always replaces
    the stored order line, regardless of their ingestion timestamps.
    """
    bronze = lake.bronze(source)
    bronze_version = bronze.version
    tables = (lake.silver_orders(source), lake.quarantine(source))
    last_versions = [table.progress.get(bronze.name, 0) for table in tables]
    added_df = lake.without_withdrawn(
        bronze.read_added(min(last_versions), bronze_version), source
    )
    progress = {bronze.name: bronze_version}
    with cached(validate_orders(added_df)) as lines_df:
        merges = [
            partial(
                table.merge_versions,
                df,
                LINE_KEY,
                get_version_order(added_df),
                progress,
            )
            for table, df, last_version in zip(
                tables, split_valid_and_quarantined(lines_df), last_versions
            )
            if last_version < bronze_version
        ]
        run_concurrently(lake.spark, merges)
    for table in tables:
        table.compact(MAX_WRITES_PER_MONTH)


def append_orders(bronze_df: DataFrame, silver: Table, quarantine: Table) -> None:
    """Append deduplicated rows to silver, routing those with an invalid customer ID to quarantine.

    This load is not idempotent: loading the same rows twice creates duplicates.
    """
    with cached(distinct_orders(bronze_df)) as deduped_df:
        silver.append(deduped_df.filter("is_valid_customer").drop("is_valid_customer"))
        rejected_df = deduped_df.filter("NOT is_valid_customer")
        if not rejected_df.isEmpty():
            quarantine.append(rejected_df)


def release_quarantine(lake: Lakehouse, source: str = ORDERS) -> DataFrame:
    """Delete quarantined lines with a valid version in silver; return all release statuses."""
    quarantine = lake.quarantine(source)
    status_df = materialize(
        with_release_status(quarantine.read(), lake.silver_orders(source).read())
    )
    quarantine.delete(status_df.filter("released"), LINE_KEY)
    return status_df


def with_release_status(quarantined_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Add a ``released`` flag and the ``silver_read_timestamp`` of the latest matching silver line.

    A line with an unparseable date is matched on order and product only.
    """
    key_without_date = ["order_id", "product_id"]
    matches_df = (
        silver_df.join(
            quarantined_df.select(*key_without_date), key_without_date, "left_semi"
        )
        .groupingSets([LINE_KEY, key_without_date], *LINE_KEY)
        .agg(F.max("read_timestamp").alias("silver_read_timestamp"))
    )
    joined_df = quarantined_df.alias("held").join(
        matches_df.alias("valid"),
        null_safe_join_condition(LINE_KEY, "held", "valid"),
        "left",
    )
    is_released = F.col("silver_read_timestamp").isNotNull().alias("released")
    return joined_df.select("held.*", is_released, "silver_read_timestamp")


def build_silver_orders_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Build a scratch lakehouse with the order extract merged into silver."""
    lake = Lakehouse.scratch(spark).adopt_extracts(data_dir, ORDERS)
    refresh_silver_orders(lake)
    return lake


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table, which holds the latest valid version of each order line."""
    return build_silver_orders_lakehouse(spark, data_dir).silver_orders().read()


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest invalid version of each order line, with its quarantine reason."""
    return build_silver_orders_lakehouse(spark, data_dir).quarantine().read()


def orders_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver and quarantine rows after an append load, flagged by ``is_valid_customer``."""
    lake = Lakehouse.scratch(spark)
    silver = lake.table("silver", ORDERS)
    quarantine = lake.table("silver", "orders_quarantine")
    append_orders(open_layers(spark, data_dir).bronze_orders, silver, quarantine)
    orders_df = silver.read().withColumn("is_valid_customer", F.lit(True))
    if quarantine.exists():
        orders_df = orders_df.unionByName(quarantine.read())
    return orders_df.select(*ORDER_COLUMNS, "is_valid_customer", *INGEST_COLUMNS)


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined line and whether a valid version in silver released it."""
    status_df = release_quarantine(build_silver_orders_lakehouse(spark, data_dir))
    return status_df.select(
        *ORDER_COLUMNS, "reason", "released", "silver_read_timestamp"
    )


def order_change_feed(
    spark: SparkSession, data_dir: str, cutoff: str = REPLAY_CUTOFF
) -> DataFrame:
    """Return the silver inserts and updates caused by rows ingested at or after ``cutoff``."""
    bronze_df = open_layers(spark, data_dir).bronze_orders
    silver = Lakehouse.scratch(spark).silver_orders()
    silver.merge(
        clean_orders(bronze_df.filter(is_ingested_before(cutoff))),
        LINE_KEY,
        known_unique=True,
    )
    cutoff_version = silver.version
    with cached(
        clean_orders(bronze_df.filter(~is_ingested_before(cutoff)))
    ) as updates_df:
        silver.merge(updates_df, LINE_KEY, known_unique=True)
    return silver.changes(
        cutoff_version, LINE_KEY, lambda df: df.select(*ORDER_COLUMNS)
    )


def clustered_orders(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Cluster silver orders into files by date range and return each row with its ``data_file``."""
    layout = replace(BY_ORDER_DATE, files=files, disjoint=True)
    table = Lakehouse.scratch(spark).table("silver", ORDERS, layout)
    table.overwrite(open_layers(spark, data_dir).silver_orders)
    return table.read().select(
        *ORDER_COLUMNS, F.col("_metadata.file_path").alias("data_file")
    )

"""Roll back order files that were ingested by mistake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.audits.arrivals import find_redeliveries
from larder.jobs.gold import build_gold_lakehouse, run_gold_job, run_gold_lines_job
from larder.lakehouse import ORDERS, Lakehouse
from larder.operators.columns import union_all
from larder.operators.joins import semi_join
from larder.plans.orders import LINE_KEY, split_valid_and_quarantined, validated_lines
from larder.session import materialize, run_concurrently
from larder.sources.extracts import REPLAY_CUTOFF


def withdraw_order_files(
    lake: Lakehouse, files_df: DataFrame, source: str = ORDERS
) -> None:
    """Permanently withdraw each ``file_name`` and restore the row versions it overwrote.

    Bronze retains the rows for auditing, but the file names are added to an exclusion list applied
    by all later runs and rebuilds. The repair uses that list, so an interrupted run can be retried.
    """
    withdrawn = lake.withdrawn_files(source)
    withdrawn.append_missing(files_df.select("file_name").distinct(), ["file_name"])
    tables = (lake.silver_orders(source), lake.quarantine(source))
    stale_keys = [
        materialize(
            semi_join(table.read(), withdrawn.read(), ["file_name"]).select(*LINE_KEY)
        )
        for table in tables
    ]
    remaining_df = lake.without_withdrawn(lake.bronze(source).read(), source)
    affected_df = materialize(
        semi_join(remaining_df, union_all(stale_keys), ["order_id"])
    )
    lines_df = materialize(validated_lines(affected_df))
    repairs = [
        partial(table.replace_keys, keys_df, LINE_KEY, semi_join(df, keys_df, LINE_KEY))
        for table, keys_df, df in zip(
            tables, stale_keys, split_valid_and_quarantined(lines_df)
        )
    ]
    run_concurrently(lake.spark, repairs)
    for get_table, job in (
        (lake.gold_orders, run_gold_job),
        (lake.gold_lines, run_gold_lines_job),
    ):
        if get_table(source).exists():
            job(lake, source)


def order_files_withdrawal(
    spark: SparkSession, data_dir: str, day: str = REPLAY_CUTOFF
) -> DataFrame:
    """Return the silver changes from withdrawing redeliveries and all files ingested on ``day``."""
    lake = build_gold_lakehouse(spark, data_dir)
    bronze_df = lake.bronze(ORDERS).read()
    before_df = lake.silver_orders().read()
    day_df = bronze_df.filter(F.to_date("read_timestamp") == F.to_date(F.lit(day)))
    file_name_dfs = [
        df.select("file_name") for df in (find_redeliveries(bronze_df), day_df)
    ]
    withdraw_order_files(lake, union_all(file_name_dfs))

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        values_df = df.select(*LINE_KEY, "file_name", "customer_id", "order_qty")
        return values_df.toDF(
            *LINE_KEY, f"{prefix}_file_name", f"{prefix}_customer_id", f"{prefix}_qty"
        )

    old_df = select_with_prefix(
        semi_join(before_df, lake.withdrawn_files().read(), ["file_name"]), "old"
    )
    joined_df = old_df.join(
        select_with_prefix(lake.silver_orders().read(), "new"), list(LINE_KEY), "left"
    )
    action = F.when(F.col("new_file_name").isNull(), "deleted").otherwise("restored")
    return joined_df.select(
        *LINE_KEY, action.alias("action"), *joined_df.columns[len(LINE_KEY) :]
    )

"""Tests for physical plan properties that matter only on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from larder.analytics.products import rank_top_products
from larder.audits.keys import duplicate_report
from larder.layers import Layers
from larder.operators.dedup import latest_by
from larder.operators.joins import join_dimension
from larder.operators.layout import Layout
from larder.operators.merge import upsert
from larder.operators.ranking import top_k
from larder.session import materialize
from tests.helpers import executed_plan, session_settings

# Disable auto-broadcast and lower the AQE skew thresholds so small tables behave like large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def test_join_dimension_uses_skew_join_with_aggregated_dimension(spark, skewed):
    dimension_df = (
        spark.range(1000).selectExpr("id % 500 AS key").groupBy("key").count()
    )
    with session_settings(LARGE_INPUT_SETTINGS):
        assert "skew=true" in executed_plan(
            join_dimension(skewed, dimension_df, ["key"])
        )


def test_join_dimension_never_broadcasts_fact_side(spark, skewed):
    dimension_df = spark.range(2_000_000).selectExpr("id AS key", "id AS attribute")
    find_left_broadcast = re.compile("BroadcastHashJoin .*BuildLeft").search
    assert find_left_broadcast(executed_plan(skewed.join(dimension_df, "key")))
    assert not find_left_broadcast(
        executed_plan(join_dimension(skewed, dimension_df, ["key"], how="inner"))
    )


def test_materialize_keeps_size_estimates_bounded_across_iterations(spark):
    df = spark.range(100)
    for _ in range(4):
        df = materialize(df.join(df.withColumn("id", -F.col("id")), "id", "full"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000


def test_hot_keys_are_reduced_before_shuffle(skewed):
    for df, map_side_operator in [
        (latest_by(skewed, ["key"], ["value"]), "partial_max"),
        (top_k(skewed, 3, ["value"], per=["key"]), "WindowGroupLimit"),
    ]:
        assert map_side_operator in executed_plan(df).partition("Exchange")[2]


def test_rank_top_products_preaggregates_before_customer_join(spark, skewed):
    order_lines_df = skewed.selectExpr(
        "string(key) AS customer_id",
        "string(value % 9) AS product_id",
        "date_from_unix_date(int(value % 9)) AS order_placement_date",
        "1D AS order_qty",
    )
    lookup_df = spark.range(9).selectExpr("string(id)", "string(id % 2)")
    dimensions = (
        lookup_df.toDF("customer_id", "city"),
        lookup_df.toDF("product_id", "product"),
    )
    top_products_df = rank_top_products(order_lines_df, *dimensions)
    with session_settings(LARGE_INPUT_SETTINGS):
        plan_below_join = re.split(
            r"Join\S* \[customer_id", executed_plan(top_products_df)
        )[1]
    assert "partial_sum" in plan_below_join


def test_small_upsert_does_not_shuffle_the_target(spark, skewed):
    source_df = spark.range(5).selectExpr("id AS key", "id AS value")
    assert "Exchange hashpartitioning" not in executed_plan(
        upsert(skewed, source_df, ["key"])
    )


def test_merge_into_a_clustered_table_shuffles_and_sorts_once(skewed):
    df = skewed.withColumn("day", F.expr("date_from_unix_date(int(key % 90))"))
    merged_df = Layout("day", ("day",)).arrange_latest(df, ["value", "day"], ["key"])
    plan = executed_plan(merged_df)
    assert (plan.count("Exchange"), plan.count(" Sort [")) == (1, 1)


def test_order_dates_are_parsed_only_once(spark, data_dirs):
    fact_df = Layers(spark, data_dirs["sample"]).mart_fact_orders
    assert executed_plan(fact_df).count("january|february") == 1


def test_duplicate_report_prunes_unused_columns(spark, data_dirs):
    plan = executed_plan(duplicate_report(spark, data_dirs["sample"]))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        "file_name" not in scanned_columns and "read_timestamp" not in scanned_columns
    )


def test_cleaning_orders_takes_a_single_shuffle(spark, data_dirs):
    assert (
        executed_plan(Layers(spark, data_dirs["sample"]).silver_orders).count(
            "Exchange"
        )
        == 1
    )

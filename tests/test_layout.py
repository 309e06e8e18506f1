"""Tests for range-clustered and Z-ordered file layouts."""

from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.jobs.gold import zorder_gold
from larder.jobs.orders import clustered_orders
from larder.operators.layout import Layout, cluster_by_range
from larder.sources.tables import Table
from tests.comparison import assert_same_rows, run_reference_sql
from tests.helpers import (
    row_multiset,
    make_df,
    mean_file_range_coverage,
    read_with_file_paths,
)


def assert_non_overlapping_ranges(df: DataFrame, column: str, min_files: int) -> None:
    ranges = sorted(
        row_multiset(
            df.groupBy("data_file").agg(F.min(column), F.max(column)).drop("data_file")
        )
    )
    assert len(ranges) >= min_files
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def test_clustered_orders_match_silver_with_non_overlapping_date_ranges(
    spark, data_dirs
):
    stored_df = clustered_orders(spark, data_dirs["sample"], files=60)
    expected_df = run_reference_sql("silver_orders", data_dirs["sample"])
    assert_same_rows(
        stored_df.drop("data_file"), expected_df.select(stored_df.columns[:-1])
    )
    assert_non_overlapping_ranges(stored_df, "order_placement_date", min_files=60)


@pytest.mark.parametrize(
    ("query", "content"),
    [(clustered_orders, "silver_orders"), (zorder_gold, "gold_fact_orders")],
)
def test_edge_case_rows_round_trip_unchanged(spark, data_dirs, query, content):
    stored_df = query(spark, data_dirs["odd"]).drop("data_file")
    assert_same_rows(
        stored_df,
        run_reference_sql(content, data_dirs["odd"]).select(stored_df.columns),
    )


@pytest.mark.parametrize("disjoint", [True, False])
def test_clustering_is_preserved_by_merge_or_restored_by_compaction(
    spark, tmp_path, disjoint
):
    def make_batch(ids):
        return make_df(
            "id int, day date",
            [(i, date(2025, 1, 1) + timedelta(i * 7 % 90)) for i in ids],
        )

    layout = Layout("day", ("day",), files=9, disjoint=disjoint)
    Table(spark, str(tmp_path), layout=layout).overwrite(make_batch(range(300)))
    reopened_table = Table(spark, str(tmp_path))
    reopened_table.merge(make_batch(range(200, 500)), ["id", "day"])
    assert_non_overlapping_ranges(
        read_with_file_paths(reopened_table), "day", min_files=9
    )
    reopened_table.merge(make_batch(range(500, 600)), ["id", "day"])
    if not disjoint:
        reopened_table.compact()
    assert reopened_table.read().count() == 600
    assert_non_overlapping_ranges(
        read_with_file_paths(reopened_table), "day", min_files=9
    )


def test_cluster_by_range_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn("day", F.greatest("id", F.lit(10_000)))
    partition_counts_df = (
        cluster_by_range(skewed_df, ["day"], 12).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 4_000


def test_zorder_gold_clusters_by_date_and_customer(spark, data_dirs):
    stored_df = zorder_gold(spark, data_dirs["sample"])
    expected_df = run_reference_sql("gold_fact_orders", data_dirs["sample"])
    assert_same_rows(stored_df.drop("data_file"), expected_df)
    stored_pdf = stored_df.toArrow().to_pandas()
    rows_per_file = stored_pdf.data_file.value_counts()
    assert len(rows_per_file) >= 16 and rows_per_file.max() < 2 * rows_per_file.min()
    assert mean_file_range_coverage(stored_pdf, "order_placement_date") < 0.55
    assert mean_file_range_coverage(stored_pdf, "customer_id") < 0.55


def test_zorder_handles_skewed_values(spark, tmp_path):
    shop_col = F.when(F.col("id") % 100 < 24, "m").otherwise(
        F.md5(F.col("id").cast("string"))
    )
    table = Table(spark, str(tmp_path))
    table.overwrite(
        spark.range(40_000).select(
            (F.col("id") ** 3).alias("size"), shop_col.alias("shop")
        )
    )
    table.optimize(["size", "shop"], files=16)
    stored_pdf = read_with_file_paths(table).toArrow().to_pandas()
    assert (
        max(
            mean_file_range_coverage(stored_pdf, "size"),
            mean_file_range_coverage(stored_pdf, "shop"),
        )
        < 0.6
    )


def test_optimize_skips_unchanged_partitions(spark, tmp_path):
    rows = [(date(2025, 1, 1), None), (date(2025, 2, 1), 'quo"te'), (None, "é")]
    table = Table(spark, str(tmp_path), layout=Layout(month_of="day"))
    table.overwrite(make_df("day date, shop string", rows))
    table.optimize(["day", "shop"])
    table.optimize(["day", "shop"])
    assert table.version == 2
    table.append(make_df("day date, shop string", rows[:1]))
    table.optimize(["day", "shop"])
    assert table.changed_months(since=3) == {202501}
    assert row_multiset(table.read()) == row_multiset(rows + rows[:1])

"""Tasks that read orders do not buffer rows, so large file splits need no extra memory."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.jobs.orders import build_silver_orders_lakehouse
from larder.jobs.withdrawal import withdraw_order_files
from larder.operators.dedup import latest_by_repartitioned, latest_by
from larder.plans.orders import clean_orders, distinct_orders, validated_lines
from larder.sources.extracts import read_extract
from larder.warehouse.models import (
    FACT_TABLE,
    build_marts,
    mart_table,
    publish_temp_staging,
)
from tests.helpers import (
    row_multiset,
    executed_plan,
    finished_stages,
    make_df,
    ingest_metadata,
    session_settings,
)
from tests.odd_extracts import generate_edge_case_extracts, write_extracts

ORDERS = 3000
QUERIES = [
    "approx_quantity_quantiles",
    "clustered_orders",
    "fact_preview",
    "gold_grain_loss",
    "order_change_feed",
    "order_line_corrections",
    "warehouse_export",
    "warehouse_load",
    "warehouse_models_build",
    "warehouse_reload",
]


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    """An extract directory of synthetic orders with ingestion dates in June and August."""
    orders = [
        (
            f"SO{number}",
            "2025/05/01",
            "1",
            "10",
            "2",
            *ingest_metadata(-60 * (number % 2)),
        )
        for number in range(ORDERS)
    ]
    tables = generate_edge_case_extracts() | {"raw_orders": orders}
    return write_extracts(tmp_path_factory.mktemp("orders"), tables)


@pytest.mark.parametrize("clean", [clean_orders, distinct_orders, validated_lines])
def test_orders_are_sorted_once_after_shuffle(spark, extracts, clean):
    plan = executed_plan(clean(read_extract(spark, extracts, "raw_orders")))
    assert [part.count(" Sort [") for part in plan.split("Exchange")] == [1, 0]


def test_hot_key_created_by_parsing_is_deduplicated_before_shuffle(spark):
    def parse_key(df):
        return df.withColumn("key", F.col("key").try_cast("int"))

    key = F.expr("if(id < 100, string(id % 50), 'unreadable ' || id)")
    raw_df = spark.range(400_000, numPartitions=4).withColumn("key", key)
    with finished_stages() as stages:
        latest_rows = row_multiset(
            latest_by_repartitioned(raw_df, ["key"], ["id"], parse_key)
        )
    assert latest_rows == row_multiset(latest_by(parse_key(raw_df), ["key"], ["id"]))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000


def many_lines(spark):
    """Return a single partition of synthetic order lines, about 20 MB as Parquet."""
    return spark.range(300_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS order_id",
        "date_from_unix_date(int(id % 50)) AS order_placement_date",
        "'1' AS customer_id",
        "'10' AS product_id",
        "2D AS order_qty",
    )


def test_fact_is_sorted_in_small_partitions_despite_large_session_splits(
    spark, warehouse, tmp_path
):
    (orders := warehouse.source("orders")).overwrite(many_lines(spark))
    (parquet_path,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(parquet_path).num_row_groups > 1
    schema = "product_id string, product_code string, year string, price_inr double"
    sources = {
        "orders": orders.read(),
        "pricing": make_df(schema, [("10", "a", "1970", 3.0)]),
    }
    large_split_conf = {
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.files.minPartitionNum": 1,
    }
    with session_settings(large_split_conf):
        build_marts(warehouse, publish_temp_staging(warehouse, sources), [FACT_TABLE])
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"
    task_prefix = F.substring_index("_metadata.file_name", "-", 2)
    task_counts_df = (
        mart_table(warehouse, FACT_TABLE)
        .read()
        .filter("revenue = 6")
        .groupBy(task_prefix)
        .count()
    )
    counts = [count for _, count in task_counts_df.collect()]
    assert sum(counts) == 300_000 and max(counts) < 200_000


def test_withdrawal_reads_bronze_once(spark, tmp_path):
    orders = [
        (
            f"SO{number}",
            "2025/05/01",
            "1",
            "10",
            "2",
            *ingest_metadata(day, f"{day}.csv"),
        )
        for number in range(50)
        for day in range(3)
    ]
    lake = build_silver_orders_lakehouse(
        spark, write_extracts(tmp_path, {"raw_orders": orders})
    )
    with finished_stages() as stages:
        withdraw_order_files(lake, make_df("file_name string", [("2.csv",)]))
    assert row_multiset(
        lake.silver_orders().read().select("file_name")
    ) == row_multiset([("1.csv",)] * 50)
    assert [stage.inputRecords() for stage in stages].count(len(orders)) == 1

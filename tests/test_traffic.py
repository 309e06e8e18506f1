"""Tests for shuffle volume, write volume and per-task input size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.plans.gold import CUSTOMER_DEFAULTS, PRODUCT_DEFAULTS, recompute_stale_lines
from larder.plans.orders import LINE_KEY
from larder.sources.extracts import extract_path, read_extract
from larder.sources.tables import Table
from larder.warehouse.export import export
from larder.warehouse.models import FACT_TABLE, mart_table
from tests.helpers import (
    row_multiset,
    finished_stages,
    session_settings,
    total_shuffle_bytes,
)

LINE_COUNT = 40_000
# The full dimensions exceed this broadcast threshold, but a small set of their ids fits.
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def lines(spark):
    """Synthetic gold order lines with long, incompressible attribute values."""
    return spark.range(LINE_COUNT, numPartitions=2).selectExpr(
        "string(id) AS order_id",
        "date_from_unix_date(int(id % 50)) AS order_placement_date",
        "string(id % 499) AS customer_id",
        "string(id % 401) AS product_id",
        "1D AS order_qty",
        *[f"sha2('{name}' || id % 499, 256) AS {name}" for name in CUSTOMER_DEFAULTS],
        *[f"sha2('{name}' || id % 401, 256) AS {name}" for name in PRODUCT_DEFAULTS],
    )


def test_recompute_shuffles_only_lines_of_stale_dimension_keys(lines):
    city = F.expr("if(customer_id = '7', 'Pune', city)")
    customers_df = (
        lines.withColumn("city", city)
        .select("customer_id", *CUSTOMER_DEFAULTS)
        .distinct()
    )
    products_df = lines.select("product_id", *PRODUCT_DEFAULTS).distinct()
    gold_df = lines.withColumns(
        {
            "city": F.expr("if(order_id = '7', 'Pune', city)"),
            "product_id": F.expr("if(order_id = '8', NULL, product_id)"),
        }
    )
    with session_settings(SMALL_BROADCASTS), finished_stages() as stages:
        recomputed_rows = recompute_stale_lines(
            gold_df, customers_df, products_df
        ).collect()
    assert row_multiset(
        (row.order_id, row.customer_changed, row.product_changed)
        for row in recomputed_rows
    ) == row_multiset(
        [
            ("8", False, True),
            *[(str(order_id), True, False) for order_id in range(506, LINE_COUNT, 499)],
        ]
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < LINE_COUNT / 4


def test_tables_and_exports_use_zstd_compression(lines, lake, warehouse, tmp_path):
    lake.silver_orders().overwrite(lines.limit(3))
    export(warehouse, {"orders": lines.limit(3)})
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_mart_fact_write_avoids_shuffle_and_compaction_merges_files(lines, warehouse):
    fact = mart_table(warehouse, FACT_TABLE)
    with finished_stages() as stages:
        fact.overwrite(lines.filter("customer_id = '7'"))
    assert stages and total_shuffle_bytes(stages) == 0
    fact.compact(max_writes=0)
    assert len(fact.read().inputFiles()) == 2
    assert row_multiset(fact.read()) == row_multiset(lines.filter("customer_id = '7'"))


def test_replace_keys_shuffles_only_key_columns_of_retained_rows(
    spark, lines, tmp_path
):
    df = lines.selectExpr("nullif(order_id, '7') AS id", "sha2(order_id, 512) AS _file")
    is_stale = F.expr("id IS NULL OR int(id) % 63 = 0")
    stale_df = df.filter(is_stale)
    replacement_df = df.filter("id = '63'").withColumn("_file", F.lit("new"))
    table = Table(spark, str(tmp_path / "odd name"))
    table.overwrite(df)
    with session_settings(NO_BROADCASTS), finished_stages() as stages:
        table.replace_keys(stale_df, ["id"], replacement_df)
    assert row_multiset(table.read()) == row_multiset(
        df.filter(~is_stale).union(replacement_df)
    )
    assert total_shuffle_bytes(stages) < 50 * LINE_COUNT


def test_mart_fact_merge_does_not_shuffle_unchanged_lines(lines, warehouse):
    original_df = lines.select(
        *LINE_KEY, "order_qty", F.sha2("order_id", 512).alias("note")
    )
    updated_df = original_df.withColumn(
        "order_qty", F.expr("if(int(order_id) % 100 = 0, 2D, 1D)")
    )
    fact = mart_table(warehouse, FACT_TABLE)
    fact.overwrite(original_df.filter("order_id != '100'"))
    with session_settings(NO_BROADCASTS), finished_stages() as stages:
        fact.merge(updated_df.filter("order_qty = 2"), LINE_KEY)
    assert row_multiset(fact.read()) == row_multiset(updated_df)
    assert total_shuffle_bytes(stages) < 60 * LINE_COUNT


def test_silver_files_are_sorted_by_date_and_order_id(lines, lake, tmp_path):
    orders_df = lines.select(*LINE_KEY).withColumn(
        "order_id", F.expr("string(int(order_id) % 1000)")
    )
    lake.silver_orders().overwrite(orders_df)
    files = [
        pq.read_table(path).to_pydict() for path in tmp_path.rglob("part-*.parquet")
    ]
    keys_per_file = [
        [*zip(file["order_placement_date"], file["order_id"])] for file in files
    ]
    assert sum(map(len, keys_per_file)) == LINE_COUNT and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_gold_lines_are_written_without_shuffle(lines, lake):
    with finished_stages() as stages:
        lake.gold_lines().merge(lines, LINE_KEY, known_unique=True)
    assert stages and total_shuffle_bytes(stages) == 0
    assert lake.gold_lines().read().count() == LINE_COUNT


@pytest.fixture(scope="module")
def large_extracts(spark, tmp_path_factory):
    """An extract directory with over 32 MB of synthetic order ids."""
    extract_dir = str(tmp_path_factory.mktemp("large"))
    order_ids_df = spark.range(280_000, numPartitions=8).selectExpr(
        "sha2(string(id), 512) AS order_id"
    )
    order_ids_df.write.parquet(
        extract_path(extract_dir, "raw_orders"), compression="none"
    )
    return extract_dir


@pytest.fixture
def plain_session(spark):
    """A session with Spark's default split sizes that does not split files just to use all cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def test_read_extract_uses_small_partitions_unless_overridden(
    plain_session, large_extracts
):
    def count_partitions():
        return read_extract(
            plain_session, large_extracts, "raw_orders"
        ).rdd.getNumPartitions()

    assert count_partitions() > 4
    plain_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert count_partitions() == 1

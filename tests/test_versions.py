"""Tests that merging the latest order line versions reuses the clustering shuffle."""

from datetime import date

from larder.jobs.orders import refresh_silver_orders
from larder.lakehouse import LAYERS, ORDERS, Lakehouse
from larder.operators.dedup import deduplicate_hot_keys
from larder.plans.orders import ORDER_KEY
from tests.helpers import row_multiset, bronze, finished_stages, make_df

LINE_COUNT = 2000


def sent(quantity: int, day: int = 0):
    rows = [
        (f"o{n}", f"2025/0{1 + n % 3}/01", "7", "8", str(quantity))
        for n in range(LINE_COUNT)
    ]
    return bronze("raw_orders", rows, day)


def count_refresh_shuffle_records(lake: Lakehouse) -> int:
    with finished_stages() as stages:
        refresh_silver_orders(lake)
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_silver_refresh_shuffles_new_order_lines_once(lake):
    lake.bronze(ORDERS).append(sent(1))
    assert LINE_COUNT <= count_refresh_shuffle_records(lake) < 1.1 * LINE_COUNT
    assert lake.silver_orders().read().count() == LINE_COUNT


def test_highest_incoming_version_overwrites_higher_stored_version(lake):
    schema = "order_id string, order_placement_date date, version int"
    day = date(2025, 1, 1)
    table = lake.silver_orders()
    for rows in (
        [("a", day, 9), ("b", day, 1), ("b", day, 2), (None, None, 9)],
        [
            ("a", day, 4),
            ("a", day, 4),
            ("a", day, None),
            (None, None, 1),
            (None, None, 3),
        ],
    ):
        table.merge_versions(make_df(schema, rows), ORDER_KEY, ["version"])
    assert row_multiset(table.read()) == row_multiset(
        [("a", day, 4), ("b", day, 2), (None, None, 3)]
    )


def test_only_hot_keys_are_deduplicated(spark):
    df = spark.range(5000).selectExpr("if(id < 100, id % 50, NULL) AS key", "id")
    deduplicated_df = deduplicate_hot_keys(df, ["key"], ["id"], crowd=1000)
    assert row_multiset(deduplicated_df) == row_multiset(
        df.filter("id < 100 OR id = 4999")
    )


def test_corrections_update_catalog_table_without_extra_shuffle(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path), environment="corrected")
    try:
        lake.bronze(ORDERS).append(sent(2))
        refresh_silver_orders(lake)
        lake.bronze(ORDERS).append(sent(1, day=1))
        assert count_refresh_shuffle_records(lake) < 2.1 * LINE_COUNT
        catalog_df = spark.table(f"{lake.schema('silver')}.{ORDERS}")
        assert row_multiset(catalog_df.select("order_qty")) == row_multiset(
            [(1.0,)] * LINE_COUNT
        )
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP SCHEMA IF EXISTS {lake.schema(layer)} CASCADE")

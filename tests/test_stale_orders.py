"""Tests that the order-grain fact table rebuilds only orders whose first line changed."""

from datetime import date

from larder.jobs.gold import run_gold_job
from larder.operators.merge import find_keys_with_changed_min
from larder.plans.gold import wide_orders
from larder.sources.tables import Table
from tests.helpers import row_multiset

ORDER_LINE_SCHEMA = (
    "order_id string, order_placement_date date, customer_id string, product_id string, "
    "order_qty double"
)


def test_only_orders_with_changed_first_line_are_rebuilt(spark, lake, monkeypatch):
    def make_order_lines(**orders):
        """Build a DataFrame of synthetic order lines, using each keyword as the order ID."""
        rows = [
            (order_id, date(2025, 1, 5), *line)
            for order_id, lines in orders.items()
            for line in lines
        ]
        return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)

    def spy_replace_keys(table, stale_keys_df, *args, replace_keys=Table.replace_keys):
        rebuilt_ids.extend(row.order_id for row in stale_keys_df.collect())
        replace_keys(table, stale_keys_df, *args)

    first_line = ("7", "1", 1.0)
    second_line = ("7", "2", 1.0)
    rebuilt_ids = []
    customers_df = spark.sql(
        "SELECT '7' customer_id, 'Shop' customer_name, 'Pune' city, 'IN' market"
    )
    products_df = spark.sql(
        "SELECT '1' product_id, 'Tea' product, 'Drinks' category, 'Food' division"
    )
    lake.silver_customers().overwrite(customers_df)
    lake.silver_products().overwrite(products_df)
    silver = lake.silver_orders()
    order_ids = ["same", "hidden", "more", "moved", "shorter", "gone"]
    silver.overwrite(
        make_order_lines(**dict.fromkeys(order_ids, [first_line, second_line]))
    )
    run_gold_job(lake)
    updated_df = make_order_lines(
        same=[first_line, second_line],
        hidden=[first_line, ("7", "2", 9.0), ("7", "3", 1.0)],
        more=[("7", "1", 9.0), second_line],
        moved=[("8", "1", 1.0), second_line],
        shorter=[second_line],
        new=[first_line],
    )
    silver.overwrite(updated_df)
    monkeypatch.setattr(Table, "replace_keys", spy_replace_keys)
    run_gold_job(lake)
    assert row_multiset(lake.gold_orders().read()) == row_multiset(
        wide_orders(updated_df, customers_df, products_df)
    )
    assert sorted(rebuilt_ids) == ["gone", "more", "moved", "new", "shorter"]


def test_find_keys_with_changed_min_handles_null_and_duplicate_keys(spark):
    before = [(None, 1), (1, None), (1, 5), (2, 3), (2, 3), (3, None), (4, 1)]
    after = [(None, 2), (1, None), (2, 3), (4, 1), (4, None)]
    snapshots = [
        spark.createDataFrame(rows, "key int, value int") for rows in (before, after)
    ]
    assert row_multiset(
        find_keys_with_changed_min(*snapshots, ["key"], ["value"])
    ) == row_multiset([(None,), (3,), (4,)])

"""Tests that streams match batch output across micro-batch boundaries, restarts and replays."""

import random

import pytest

from larder.jobs.orders import refresh_silver_orders
from larder.lakehouse import ORDERS
from larder.streaming.orders import OrderStreams
from tests.helpers import row_multiset, bronze, stopped_before_publishing

STREAMS = {
    "stream_silver_orders": lambda streams, _: streams.to_silver(),
    "stream_distinct_orders": lambda streams, _: streams.to_distinct_rows(),
    "stream_ingest_monitor": lambda streams, _: streams.to_ingest_monitor(),
    "stream_daily_revenue": lambda streams, layers: streams.to_daily_revenue(
        layers.silver_products, layers.yearly_prices
    ),
    "stream_enriched_orders": lambda streams, layers: streams.to_live_feed(
        layers.silver_customers, layers.silver_products, layers.yearly_prices
    ),
}


def test_stream_is_idempotent_and_rebuilds_restored_or_dropped_table(lake):
    lake.bronze(ORDERS).append(
        bronze("raw_orders", [("A", "2025/07/01", "1", "P", "2")])
    )
    silver = OrderStreams(lake).to_silver()
    version = silver.version
    assert OrderStreams(lake).to_silver().version == version
    silver.restore(1)
    assert OrderStreams(lake).to_silver().read().count() == 1
    silver.drop()
    assert OrderStreams(lake).to_silver().read().count() == 1


def test_stream_skips_rolled_back_and_uncommitted_rows(lake):
    table = lake.bronze(ORDERS)
    for order_id in ("kept", "taken back"):
        table.append(bronze("raw_orders", [(order_id, "2025/07/01", "1", "P", "2")]))
    table.restore(1)
    with stopped_before_publishing(table):
        table.append(bronze("raw_orders", [("stopped", "2025/07/01", "1", "P", "2")]))
    table.append(bronze("raw_orders", [("later", "2025/07/01", "1", "P", "2")]))
    silver = OrderStreams(lake).to_silver()
    assert row_multiset(silver.read().select("order_id")) == row_multiset(
        zip(["kept", "later"])
    )


def test_alternating_stream_and_batch_runs_stay_incremental(lake):
    silver = lake.silver_orders()
    jobs = [
        lambda: OrderStreams(lake).to_silver(),
        lambda: refresh_silver_orders(lake),
    ] * 2
    for month, job in enumerate(jobs, start=1):
        version = silver.version
        order_line = ("A", f"2025/0{month}/01", "1", "P", "2")
        lake.bronze(ORDERS).append(bronze("raw_orders", [order_line]))
        job()
        assert silver.changed_months(version) == {202500 + month}
    assert silver.read().count() == 4


def test_stream_skips_adopted_extract_already_processed_by_batch_job(lake, data_dirs):
    refresh_silver_orders(lake.adopt_extracts(data_dirs["odd"], ORDERS))
    version = lake.silver_orders().version
    assert OrderStreams(lake).to_silver().changed_months(version) == set()

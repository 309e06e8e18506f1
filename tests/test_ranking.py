"""Tests for rankings, running totals and medians."""

import random
from datetime import date
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from larder.analytics.revenue import classify_products
from larder.operators.ranking import exact_median, with_running_totals, top_k
from tests.helpers import row_multiset, make_df, session_settings


@pytest.fixture(autouse=True)
def many_slices():
    """Disable AQE partition coalescing so that small test groups span multiple partitions."""
    with session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_top_k_ranks_per_group_or_globally():
    df = make_df("g string, v int", [("a", 1), ("a", 3), ("a", 2), (None, 0)])
    assert row_multiset(top_k(df, 2, [F.desc("v")], ["g"])) == row_multiset(
        [("a", 3, 1), ("a", 2, 2), (None, 0, 1)]
    )
    assert row_multiset(top_k(df, 1, ["v"])) == row_multiset([(None, 0, 1)])


def test_running_totals_accumulate_across_partitions():
    groups = {"hot": range(500, 0, -1), "small": [7, 3], "single": [1]}
    df = make_df(
        "g string, v int",
        [(name, v) for name, values in groups.items() for v in values],
    )
    totals_df = with_running_totals(df, ["g"], [F.desc("v")], {"v": F.col("v")})
    assert row_multiset(totals_df) == row_multiset(
        (name, value, running_total, sum(values))
        for name, values in groups.items()
        for value, running_total in zip(values, accumulate(values))
    )


def test_abc_classification_handles_exact_thresholds_and_extreme_revenue():
    typical_revenues = zip("PQRS", [0.14, 0.1, 0.045, 0.015])
    rows = [(date(2024, 1, 1), *row) for row in typical_revenues]
    rows += [(date(2025, 1, 1), "P", 1e45), (date(2025, 1, 1), "Q", 1.0)]
    fact_df = make_df(
        "order_placement_date date, product_id string, revenue double", rows
    )
    classified_rows = classify_products(fact_df).orderBy("year", "position").collect()
    assert [row.abc_class for row in classified_rows] == list("AABC" + "AC")
    assert (
        classified_rows[3].cumulative_share == classified_rows[5].cumulative_share == 1
    )


def test_exact_median_matches_statistics_median():
    rng = random.Random(1)
    groups = {
        size: [float(rng.randint(-9, size)) for _ in range(size)]
        for size in [*range(1, 12), 400]
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        make_df("g int, v double", [*rows, (0, None)]), ["g"], "v"
    )
    assert dict(medians_df.collect()) == {
        size: median(values) for size, values in groups.items()
    }

"""Validate sketches and models against exact values or held-out data."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.analytics.customers import (
    approx_active_customers,
    estimate_active_customers,
    segment_customers,
)
from larder.analytics.demand import forecast_weekly_units
from larder.analytics.pricing import estimate_elasticity
from larder.analytics.products import (
    category_suggestions,
    compute_quantity_quantiles,
    suggest_categories,
)
from larder.layers import Layers
from larder.plans.products import clean_products
from larder.session import materialize
from tests.comparison import run_reference_sql
from tests.helpers import row_multiset, bronze, make_df, session_settings

ORDER_LINE_SCHEMA = (
    "order_id string, order_placement_date date, customer_id string, product_id string, "
    "order_qty double"
)
ALTERNATE_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module", params=["sample", "odd"])
def lines(request, spark, data_root, data_dirs) -> DataFrame:
    data_dir = (
        str(data_root / "sf0.01") if request.param == "sample" else data_dirs["odd"]
    )
    return materialize(Layers(spark, data_dir).silver_orders)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_active_customer_estimates_are_close_to_exact_counts(spark, data_dirs, data):
    exact = run_reference_sql("active_customers", data_dirs[data]).to_pandas()
    merged = to_pandas(approx_active_customers(spark, data_dirs[data])).merge(
        exact, how="outer"
    )
    assert len(merged) == len(exact)
    errors = (merged.customer_estimate - merged.customers).abs()
    assert (errors <= np.maximum(1, 0.03 * merged.customers)).all()


def test_active_customer_estimates_stay_accurate_at_high_cardinality(spark):
    orders = spark.range(200_000).selectExpr(
        "string(id) AS customer_id",
        "'P' AS product_id",
        "make_date(2025, 1 + id % 2, 1) AS order_placement_date",
    )
    estimates = to_pandas(
        estimate_active_customers(
            orders, make_df("product_id string, division string", [])
        )
    )
    assert np.allclose(estimates.customer_estimate, estimates.line_count, rtol=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, lines):
    hot_key_lines = spark.range(100_000).selectExpr(
        "'hot' AS product_id", "double(id * 7919 % 50021) AS order_qty"
    )
    quantities = lines.select("product_id", "order_qty").union(hot_key_lines)
    by_product = to_pandas(quantities).groupby("product_id").order_qty
    estimates = compute_quantity_quantiles(quantities).collect()
    assert len(estimates) == by_product.ngroups
    for row in estimates:
        sorted_qty = np.sort(by_product.get_group(row.product_id))
        assert (row.line_count, row.max_qty) == (len(sorted_qty), sorted_qty[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_qty == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_qty)).min()
                <= 0.002 * len(sorted_qty) + 1
            )


def test_forecast_reports_correct_actuals_and_beats_baseline_on_held_out_weeks(lines):
    sales = lines.select("product_id", "order_placement_date", "order_qty").collect()
    latest_date = max(day for _, day, _ in sales)
    weekly_units = defaultdict(float)
    for product_id, day, units in sales:
        weekly_units[product_id, (latest_date - day).days // 7] += units
    training_products = {
        product_id for product_id, weeks_ago in weekly_units if weeks_ago >= 4
    }
    forecast = forecast_weekly_units(lines)
    assert row_multiset(forecast.drop("forecast_units")) == row_multiset(
        (
            key,
            latest_date - timedelta(7 * weeks_ago + 6),
            weekly_units[key, weeks_ago],
            sum(weekly_units[key, lag] for lag in range(4, 8)) / 4,
        )
        for key, weeks_ago in product(training_products, range(4))
    )
    forecast_pdf = to_pandas(forecast)
    assert (
        np.isfinite(forecast_pdf.forecast_units).all()
        and (forecast_pdf.forecast_units >= 0).all()
    )
    if len(forecast_pdf) >= 1000:
        errors = forecast_pdf[["forecast_units", "baseline_units"]].sub(
            forecast_pdf.actual_units, axis=0
        )
        sum_squared_errors = errors.pow(2).sum()
        assert sum_squared_errors.forecast_units < sum_squared_errors.baseline_units


def test_forecast_is_independent_of_held_out_weeks_and_partitioning(lines):
    latest_date = lines.agg(F.max("order_placement_date")).first()[0]
    is_held_out = F.col("order_placement_date") > latest_date - timedelta(28)
    perturbed = lines.withColumn(
        "order_qty", F.when(is_held_out, 999.0).otherwise(F.col("order_qty"))
    )
    expected = row_multiset(forecast_weekly_units(lines).drop("actual_units"))
    with session_settings(ALTERNATE_PARTITION_SETTINGS):
        assert (
            row_multiset(
                forecast_weekly_units(perturbed.repartition(3)).drop("actual_units")
            )
            == expected
        )


def test_forecast_without_holdout_extrapolates_constant_demand():
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(140)]
    constant_demand = make_df(
        ORDER_LINE_SCHEMA,
        [
            ("A", day, "1", key, units)
            for day in days
            for key, units in (("P", 1.0), ("Q", 3.0))
        ],
    )
    forecast = forecast_weekly_units(constant_demand, held_out_weeks=0)
    assert row_multiset(
        forecast.select("product_id", "week_start", "forecast_units")
    ) == row_multiset(
        (key, days[-1] + timedelta(1 + 7 * week), units)
        for (key, units), week in product([("P", 7.0), ("Q", 21.0)], range(4))
    )


def build_feature_matrix(customers: pd.DataFrame) -> np.ndarray:
    log_features = np.log1p(
        customers[["order_count", "mean_qty", "recency_days"]].to_numpy(float)
    )
    return (log_features - log_features.mean(0)) / np.where(
        np.ptp(log_features, 0) > 0, log_features.std(0), 1
    )


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(2)


def test_segments_are_deterministic_with_inertia_near_best_kmeans_restart(lines):
    segments = segment_customers(lines)
    customers = to_pandas(segments).sort_values("customer_id")
    by_customer = to_pandas(lines).groupby("customer_id")
    last_dates = by_customer.order_placement_date.max()
    assert customers.order_count.tolist() == by_customer.order_id.nunique().tolist()
    assert np.allclose(customers.mean_qty, by_customer.order_qty.mean())
    assert customers.recency_days.tolist() == [
        (last_dates.max() - day).days for day in last_dates
    ]

    points = build_feature_matrix(customers)
    labels = customers.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    distances = squared_distances_to_centroids(points, labels)
    assert (distances.argmin(1) == labels).mean() >= 0.98
    rng = np.random.default_rng(1)
    best_inertia = np.inf
    for _ in range(60):
        trial_distances = (
            (points[:, None] - rng.choice(points, 4, replace=False)) ** 2
        ).sum(2)
        for _ in range(40):
            trial_distances = squared_distances_to_centroids(
                points, trial_distances.argmin(1)
            )
        best_inertia = min(best_inertia, trial_distances.min(1).sum())
    assert distances[np.arange(len(points)), labels].sum() <= 1.05 * best_inertia
    with session_settings(ALTERNATE_PARTITION_SETTINGS):
        assert row_multiset(segment_customers(lines.repartition(3))) == row_multiset(
            segments
        )


@pytest.mark.parametrize(
    ("quantities", "segments"),
    [([5, 5, 5], 1), ([1, 1, 9], 2), ([100, 100.1, 100.2, 1e6, 1e6], 4)],
)
def test_segment_count_matches_distinct_feature_vectors_up_to_four(
    quantities, segments
):
    rows = [
        ("A", date(2025, 1, 1), str(index), "P", float(units))
        for index, units in enumerate(quantities)
    ]
    result = (
        segment_customers(make_df(ORDER_LINE_SCHEMA, rows)).select("segment").distinct()
    )
    assert row_multiset(result) == row_multiset(zip(range(segments)))


def test_elasticity_recovers_exponent_despite_different_price_levels_and_outlier():
    months = [date(2025, month, 1) for month in range(1, 7)]
    price_rows = [
        (key, day, level * (10.0 + day.month))
        for day in months
        for key, level in (("P", 1), ("Q", 50))
    ]
    order_rows = [
        ("A", day, "1", key, {"P": 1e3, "Q": 7e7}[key] * price**-1.5)
        for key, day, price in price_rows
    ]
    july = date(2025, 7, 1)
    result = estimate_elasticity(
        make_df(ORDER_LINE_SCHEMA, [*order_rows, ("A", july, "1", "P", 30.0)]),
        make_df(
            "product_id string, month date, gross_price double",
            [*price_rows, ("P", july, 1500.0)],
        ),
        make_df("product_id string, division string", [("P", "Bars"), ("Q", "Bars")]),
    )
    assert tuple(result.first()) == ("Bars", 12, 2, pytest.approx(-1.5))


def test_category_suggestions_meet_accuracy_threshold_on_test_split(spark, data_root):
    predictions = to_pandas(category_suggestions(spark, str(data_root / "sf0.01")))
    test_set = predictions[predictions.split == "test"]
    assert (
        len(test_set) >= 50
        and (test_set.category == test_set.suggested_category).mean() >= 0.8
    )
    assert set(predictions.suggested_category) <= set(
        predictions[predictions.split == "train"].category
    )


def test_suggestions_are_case_insensitive_and_require_training_data():
    unlabelled = [
        ("8", "WHEY", None),
        ("9", "whey", "misc"),
        ("10", "", None),
        ("11", None, None),
    ]
    labelled = [(f"w{n}", f"Whey {n}", "protein bars") for n in range(5)]
    labelled += [(f"s{n}", f"Salt {n}", "electrolyte mix") for n in range(12)]

    def get_suggestions(rows):
        predictions = suggest_categories(clean_products(bronze("raw_products", rows)))
        unlabelled_predictions = predictions.where("split = 'unlabelled'")
        return dict(
            unlabelled_predictions.select("product_id", "suggested_category").collect()
        )

    assert get_suggestions(unlabelled + labelled) == {
        "8": "Protein Bars",
        "9": "Protein Bars",
        "10": "Electrolyte Mix",
    }
    assert get_suggestions(unlabelled) == dict.fromkeys(["8", "9", "10"])

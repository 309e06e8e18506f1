"""Rolling demand and demand forecasts per product, for replenishment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numbers import total
from larder.layers import open_layers
from larder.plans.orders import ORDER_DATE
from larder.session import materialize

HORIZON_WEEKS = 4

# Candidate half-lives for exponential smoothing, in weeks; a backtest selects the best one.
HALF_LIVES = (6, 13, 26, 52)


def compute_rolling_demand(lines: DataFrame) -> DataFrame:
    """Compute units per product and order date, with rolling sums over 7 and 28 calendar days."""
    daily = lines.groupBy("product_id", ORDER_DATE).agg(
        F.sum("order_qty").alias("units")
    )
    window = Window.partitionBy("product_id").orderBy(F.unix_date(ORDER_DATE))
    return daily.withColumns(
        {
            "units_7d": F.sum("units").over(window.rangeBetween(-6, 0)),
            "units_28d": F.sum("units").over(window.rangeBetween(-27, 0)),
            "active_days_28d": F.count("*").over(window.rangeBetween(-27, 0)),
        }
    )


def forecast_weekly_units(
    lines: DataFrame,
    held_out_weeks: int = HORIZON_WEEKS,
    half_lives: Sequence[float] = HALF_LIVES,
) -> DataFrame:
    """Forecast four weeks of units per product, holding out the latest ``held_out_weeks``.

    Weeks are counted back from the latest order date. With no holdout, the forecast covers future
    weeks. The output also includes ``actual_units`` and ``baseline_units``, the mean of the last
    four training weeks.

    Most products have demand too sparse to forecast from their own recent weeks. Recent total
    demand is therefore allocated top-down, weighting each product by its smoothed order line rate
    times its typical line quantity. The half-life is selected by a backtest four weeks earlier.
    """
    daily = materialize(
        lines.groupBy("product_id", F.unix_date(ORDER_DATE).alias("day")).agg(
            F.count("*").alias("lines"),
            F.sum("order_qty").alias("units"),
            F.sum(F.log("order_qty")).alias("log_units"),
        )
    )
    latest_day = F.lit(daily.agg(F.max("day")).first()[0]).cast("int")
    cutoff_age = held_out_weeks
    backtest_cutoff_age = held_out_weeks + HORIZON_WEEKS
    forecast_ages = range(cutoff_age - HORIZON_WEEKS, cutoff_age)
    product_stats = materialize(
        daily.withColumn("age", F.floor((latest_day - F.col("day")) / 7))
        .groupBy("product_id")
        .agg(
            F.array(*[_sum_units(age, weeks=1) for age in forecast_ages]).alias(
                "actual"
            ),
            (_sum_units(cutoff_age, HORIZON_WEEKS) / HORIZON_WEEKS).alias(
                "baseline_units"
            ),
            F.array(
                *[_forecast_weight(cutoff_age, half_life) for half_life in half_lives]
            ).alias("weights"),
            F.array(
                *[
                    _forecast_weight(backtest_cutoff_age, half_life)
                    for half_life in half_lives
                ]
            ).alias("backtest"),
        )
        .filter(F.col("weights")[0].isNotNull())
    )
    weight = F.col("weights")[_select_best_half_life(product_stats, len(half_lives))]
    units_per_weight = product_stats.agg(
        F.try_divide(F.sum("baseline_units"), F.sum(weight))
    ).scalar()
    # Round to six decimals to mask floating-point differences from partition summation order.
    forecast = F.round(F.coalesce(weight * units_per_weight, F.lit(0.0)), 6)
    weeks = product_stats.withColumn("forecast_units", forecast).select(
        "*", F.posexplode("actual").alias("index", "actual_units")
    )
    age = F.col("index") + forecast_ages.start
    return weeks.select(
        "product_id",
        F.date_from_unix_date(latest_day - 7 * age - 6).alias("week_start"),
        "actual_units",
        "baseline_units",
        "forecast_units",
    )


def _sum_units(min_age: int, weeks: int) -> Column:
    """Return an aggregate that sums units over ``weeks`` weeks, going back from age ``min_age``."""
    return total(
        F.when(F.col("age").between(min_age, min_age + weeks - 1), F.col("units"))
    )


def _forecast_weight(min_age: int, half_life: float) -> Column:
    """Return an aggregate for a product's allocation weight, using weeks aged ``min_age`` or more.

    The order line rate covers only the weeks since the product's first order. Line quantity uses a
    geometric mean, which is robust to outliers such as mistyped quantities.
    """
    decay = 0.5 ** (1 / half_life)
    weeks_back = F.when(F.col("age") >= min_age, F.col("age") - min_age)
    exposure = (1 - F.pow(decay, F.max(weeks_back) + 1)) / (1 - decay)
    rate = F.sum(F.pow(decay, weeks_back) * F.col("lines")) / exposure
    log_units, line_count = (
        F.sum(F.when(weeks_back >= 0, F.col(c))) for c in ("log_units", "lines")
    )
    return rate * F.exp(log_units / line_count)


def _select_best_half_life(product_stats: DataFrame, num_candidates: int) -> int:
    """Return the index of the half-life with the best least-squares fit in the backtest."""
    actual = F.col("baseline_units")
    weights = [F.col("backtest")[index] for index in range(num_candidates)]
    score_exprs = [
        F.try_divide(F.sum(weight * actual) ** 2, F.sum(weight * weight))
        for weight in weights
    ]
    scores = [
        float(f"{score or 0:.9g}") for score in product_stats.agg(*score_exprs).first()
    ]
    return scores.index(max(scores))


def rolling_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units per product with rolling totals."""
    return compute_rolling_demand(open_layers(spark, data_dir).silver_orders)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast per product, using the latest four weeks as the holdout."""
    return forecast_weekly_units(open_layers(spark, data_dir).silver_orders)

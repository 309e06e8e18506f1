"""Join helpers for filtering rows by key and enriching them without row loss or fan-out."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.columns import with_opaque_columns


def null_safe_join_condition(
    keys: Sequence[str], left_alias: str, right_alias: str
) -> list[Column]:
    """Build null-safe equality conditions on the join keys of two aliased DataFrames."""
    return [
        F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
        for key in keys
    ]


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``others``, using a null-safe left anti join."""
    keys_df = others.select(*keys).alias("unwanted")
    return rows.alias("rows").join(
        keys_df, null_safe_join_condition(keys, "rows", "unwanted"), "left_anti"
    )


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``others``, using a null-safe left semi join."""
    keys_df = others.select(*keys).alias("wanted")
    return rows.alias("rows").join(
        keys_df, null_safe_join_condition(keys, "rows", "wanted"), "left_semi"
    )


def join_dimension(
    rows: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
    how: Literal["left", "inner", "left_semi"] = "left",
) -> DataFrame:
    """Join to a dimension with unique keys, filling null and unmatched values from ``defaults``.

    There is no broadcast hint, because dimensions grow with the data. Spark broadcasts a dimension
    that it measures as small, and otherwise shuffles both sides and splits skewed partitions. That
    skew join optimization applies only if both sides come directly from a shuffle, which is not the
    case for a dimension that was just aggregated by its key. Wrapping the keys in a no-op
    expression hides that partitioning from the optimizer.
    """
    dimension_df = dimension_df.withColumns({key: F.greatest(key, key) for key in keys})
    if how == "inner":
        joined_df = _inner_join_dimension(rows, dimension_df, list(keys))
    else:
        joined_df = rows.join(dimension_df, list(keys), how)
    if not defaults:
        return joined_df
    return joined_df.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def _inner_join_dimension(
    rows: DataFrame, dimension_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Perform an inner join in which only the dimension can be broadcast.

    Spark estimates scan size from compressed bytes, so it can mistake a large, repetitive table for
    the smaller side. A filtered left join avoids this because its left side is never broadcast.
    """
    flagged_df = dimension_df.withColumn("_found", F.lit(True))
    joined_df = rows.dropna(subset=keys).join(flagged_df, keys, "left")
    return (
        with_opaque_columns(joined_df, _found=F.col("_found"))
        .filter("_found")
        .drop("_found")
    )


def as_of_join(
    rows: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    as_of: str,
    valid_from: str,
) -> DataFrame:
    """Join each row to its key's history entry with the latest ``valid_from <= as_of``.

    ``history_df`` has one entry per key and non-null ``valid_from``. Both time columns are dates or
    timestamps. Rows that precede their key's first entry get nulls.

    Each entry is exploded into the years in which it is valid, so a single equi-join compares a row
    only with entries for the same year. Future years are capped at the current year, which bounds
    the expansion of open-ended entries. No window function is applied to ``rows``.
    """
    current_year = F.lit(date.today().year)

    def to_year_bucket(time_column: str) -> Column:
        return F.least(F.year(time_column), current_year)

    valid_to = F.lead(valid_from).over(Window.partitionBy(*keys).orderBy(valid_from))
    years = F.explode(F.sequence(to_year_bucket(valid_from), to_year_bucket("_until")))
    entries_df = history_df.withColumn("_until", valid_to).withColumn("_year", years)
    probe_df = rows.withColumn("_year", to_year_bucket(as_of))
    join_condition = [
        *[F.col(f"probe.{key}") == F.col(f"entry.{key}") for key in [*keys, "_year"]],
        F.col(f"entry.{valid_from}") <= F.col(f"probe.{as_of}"),
        F.col("_until").isNull() | (F.col(f"probe.{as_of}") < F.col("_until")),
    ]
    return (
        probe_df.alias("probe")
        .join(entries_df.alias("entry"), join_condition, "left")
        .select(
            *[f"probe.{name}" for name in rows.columns],
            *[f"entry.{name}" for name in history_df.columns if name not in keys],
        )
    )

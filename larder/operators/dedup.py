"""Deterministic deduplication by key, independent of input order and partitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import quoted
from larder.operators.joins import semi_join, without_keys
from larder.session import materialize

_HOT_KEY_THRESHOLD = 100_000
_SAMPLES_PER_HOT_KEY = 20


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def latest_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on all other columns.

    Nulls sort lowest and null keys compare equal. This uses an aggregate rather than a window, so
    partial aggregation reduces a key with billions of versions to one row per task before the
    shuffle, and selecting only the keys costs the same as a plain ``distinct``.
    """
    return _select_row_per_key(rows, keys, order_by, F.max)


def first_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, using the same ordering as :func:`latest_by`."""
    return _select_row_per_key(rows, keys, order_by, F.min)


def latest_by_repartitioned(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply :func:`latest_by` to ``parse(rows)``, optimized for large inputs with few duplicates.

    :func:`latest_by` sorts each task's entire input, so its memory use grows with the file split
    size. Here only hot keys are deduplicated first (see :func:`deduplicate_hot_keys`). The other
    rows stream into the shuffle and are sorted once, one partition at a time.
    """
    reduced_df = deduplicate_hot_keys(rows, keys, order_by, parse=parse)
    return latest_by(reduced_df.repartition(*keys), keys, order_by)


def deduplicate_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    crowd: int = _HOT_KEY_THRESHOLD,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply :func:`latest_by` only to hot keys, those with roughly ``crowd`` rows or more.

    Afterwards the rows of any key fit in one task, and only the hot keys have been shuffled. Hot
    keys are detected by sampling, which does not affect which row of a key is the latest.

    The sample is evaluated eagerly, so ``rows`` should be cached or stored. Pass any row-level
    preprocessing as ``parse``, so that the sampling pass parses only the sampled rows.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / crowd)
    sample_counts_df = repeated_keys(
        parse(rows.sample(fraction=fraction, seed=0)), keys
    )
    hot_keys_df = sample_counts_df.filter(F.col("row_count") >= fraction * crowd)
    rows = parse(rows)
    if hot_keys_df.isEmpty():
        return rows
    hot_keys_df = F.broadcast(materialize(hot_keys_df))
    latest_df = latest_by(semi_join(rows, hot_keys_df, keys), keys, order_by)
    return without_keys(rows, hot_keys_df, keys).union(latest_df)


def merge_partial_updates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    update_mask_column: str,
) -> DataFrame:
    """Merge partial updates into one row per key, using the same ordering as :func:`latest_by`.

    ``update_mask_column`` lists the columns that each row sets. Each value comes from the latest
    row that sets it, even to null. Non-null values always count as set, as do all columns of a row
    with no mask.
    """
    if update_mask_column not in rows.columns:
        return latest_by(rows, keys, order_by)
    columns = [name for name in rows.columns if name != update_mask_column]
    sort_key = F.struct(
        *[quoted(n) for n in dict.fromkeys([*order_by, *columns]) if n not in keys]
    )

    def get_latest_value(name: str) -> Column:
        is_updated = F.col(update_mask_column).isNull() | F.array_contains(
            update_mask_column, name
        )
        return F.max(F.when(is_updated | F.col(quoted(name)).isNotNull(), sort_key))[
            name
        ].alias(name)

    latest_values = [get_latest_value(name) for name in columns if name not in keys]
    return rows.groupBy(*keys).agg(*latest_values).select(*map(quoted, columns))


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *rows.columns]) if name not in keys
    ]
    if not sort_columns:
        return rows.distinct()
    selected_row = agg_func(F.struct(*map(quoted, sort_columns))).alias("_winner")
    columns = [
        quoted(name) if name in keys else f"_winner.{quoted(name)}"
        for name in rows.columns
    ]
    return rows.groupBy(*keys).agg(selected_row).select(*columns)


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``."""
    return (
        rows.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def require_unique(rows: DataFrame, keys: Sequence[str], subject: str) -> None:
    """Raise :class:`DuplicateKeyError` with an example key if any key is duplicated."""
    if duplicate := repeated_keys(rows, keys).first():
        raise DuplicateKeyError(
            f"{subject} holds a key more than once: {duplicate.asDict()}"
        )

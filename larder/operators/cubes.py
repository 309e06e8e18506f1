"""Cube aggregations with exact distinct counts."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import wide_hash

_FOOTPRINT_COLUMNS = ("_footprint_1", "_footprint_2")


def cube_with_distinct_count(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
    counted: str,
) -> DataFrame:
    """Compute ``measures`` and the ``distinct_count`` of ``counted`` for every grouping set.

    ``measures`` must be additive aggregates. Neither the dimensions nor ``counted`` may be null,
    since null marks a rolled-up dimension.

    Spark's built-in cube shuffles each counted value once per grouping set. However, values with
    the same footprint (the set of cube cells they occur in) contribute equally to every distinct
    count. They are pre-aggregated to one row per footprint and cell, so only those few rows are
    expanded.
    """
    measure_sums = [F.sum(name).alias(name) for name in measures]
    cells_df = df.groupBy(counted, *dimensions).agg(
        *[measures[name].alias(name) for name in measures]
    )
    # Each window partition has at most one row per cube cell, however frequent the value is.
    value_window = Window.partitionBy(counted)
    footprint_hashes = [
        F.bit_xor(part).over(value_window)
        for part in wide_hash(*map(F.col, dimensions))
    ]
    preaggregated_df = (
        cells_df.withColumns(dict(zip(_FOOTPRINT_COLUMNS, footprint_hashes)))
        .groupBy(*_FOOTPRINT_COLUMNS, *dimensions)
        .agg(*measure_sums, F.count("*").alias("_values"))
    )
    grouping_sets = [
        [*_FOOTPRINT_COLUMNS, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        preaggregated_df.groupingSets(grouping_sets, *_FOOTPRINT_COLUMNS, *dimensions)
        .agg(*measure_sums, F.max("_values").alias("_values"))
        .groupBy(*dimensions)
        .agg(*measure_sums, F.sum("_values").alias("distinct_count"))
    )

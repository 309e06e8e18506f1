"""Rankings, running totals and medians that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import join_dimension
from larder.session import materialize


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``position``.

    Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_running_totals(
    df: DataFrame,
    per: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` columns for each measure.

    The ``per`` columns must not be null, and ``order_by`` must have no ties within a group.

    A window over a whole group would run in one task. Instead, groups are range-partitioned, and
    each partition's running sum is offset by the totals of the preceding partitions.
    """
    temp_columns = {name: f"_own_{name}" for name in measures}
    partitioned_df = materialize(
        df.withColumns(
            {temp_columns[name]: measure for name, measure in measures.items()}
        )
        .repartitionByRange(*per, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*per, "_slice"]
    group_window = Window.partitionBy(*per)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*[F.sum(column).alias(column) for column in temp_columns.values()])
        .select(
            *partition_keys,
            *[
                F.sum(temp_columns[name])
                .over(preceding_window)
                .alias(f"_before_{name}")
                for name in measures
            ],
            *[
                F.sum(temp_columns[name]).over(group_window).alias(f"total_{name}")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return join_dimension(
        partitioned_df,
        offsets,
        partition_keys,
        {f"_before_{name}": 0 for name in measures},
    ).select(
        *df.columns,
        *[
            (
                F.col(f"_before_{name}")
                + F.sum(temp_columns[name]).over(running_window)
            ).alias(f"running_{name}")
            for name in measures
        ],
        *[f"total_{name}" for name in measures],
    )


def exact_median(df: DataFrame, per: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` is avoided
    because it collects all distinct values of a group in one buffer.
    """
    value_counts = (
        df.filter(F.col(value_column).isNotNull()).groupBy(*per, value_column).count()
    )
    cumulative_counts = with_running_totals(
        value_counts, per, [value_column], {"rows": F.col("count")}
    )
    midpoint = F.col("total_rows") / 2
    spans_midpoint = midpoint.between(
        F.col("running_rows") - F.col("count"), F.col("running_rows")
    )
    return (
        cumulative_counts.filter(spans_midpoint)
        .groupBy(*per)
        .agg(F.avg(value_column).alias("median"))
    )

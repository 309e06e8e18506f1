"""Data profiling operators. Each profile scans its table once unless noted otherwise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import parse_date
from larder.functions.numbers import SIGNED_NUMBER_PATTERN, total
from larder.functions.text import (
    null_unless_allowed,
    full_match,
    quoted,
    trim_whitespace,
)
from larder.operators.columns import union_all


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its position, type, row count and null count."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(quoted(field.name))).alias("null_count"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row of null and uniqueness statistics for a candidate key column."""
    is_non_null = F.col(key).isNotNull()
    frequency = F.col("count")
    rows_per_key = df.groupBy(key).count()
    return rows_per_key.agg(
        total(frequency).alias("row_count"),
        total(F.when(~is_non_null, frequency)).alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        F.count_if(is_non_null & (frequency > 1)).alias("repeated_keys"),
        F.coalesce(F.max(F.when(is_non_null, frequency)), F.lit(0)).alias(
            "max_rows_per_key"
        ),
    )


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank, padded and exact distinct counts and min/max length per string column."""
    value, frequency = F.col("value"), F.col("count")
    trimmed = trim_whitespace(value)
    grouped_values = df.unpivot([], list(columns), "column_name", "value").groupBy(
        "column_name", "value"
    )
    # Add an uncounted placeholder row per column so that it is reported even for an empty table.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    value_counts = grouped_values.count().unionByName(
        placeholder_df, allowMissingColumns=True
    )
    return value_counts.groupBy("column_name").agg(
        total(frequency).alias("row_count"),
        total(F.when(value.isNull(), frequency)).alias("null_count"),
        total(F.when(trimmed == "", frequency)).alias("blank_count"),
        total(F.when((trimmed != "") & (trimmed != value), frequency)).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
    )


def infer_types(df: DataFrame, columns: Sequence[str], group_column: str) -> DataFrame:
    """Infer the narrowest type of each string column, per group and overall (as a null group)."""
    value = F.col("value")
    return (
        df.unpivot(group_column, list(columns), "column_name", "value")
        .groupingSets(
            [[group_column, "column_name"], ["column_name"]],
            group_column,
            "column_name",
        )
        .agg(
            F.count(value).alias("value_count"),
            _infer_narrowest_type(value).alias("inferred_type"),
        )
    )


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values."""
    text_columns = {name: F.col(quoted(name)) for name in columns}
    types = df.agg(*map(_infer_narrowest_type, text_columns.values())).first()
    return df.withColumns(
        {
            name: text_columns[name].cast(data_type)
            for name, data_type in zip(text_columns, types)
        }
    )


def _infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first of bigint, double, date and string that fits all non-null values."""

    def all_match(condition: Column) -> Column:
        return F.bool_and(F.when(text.isNotNull(), condition))

    return (
        F.when(all_match(full_match(text, "-?[0-9]{1,18}")), "bigint")
        .when(all_match(full_match(text, SIGNED_NUMBER_PATTERN)), "double")
        .when(all_match(parse_date(text, ["yyyy-MM-dd"]).isNotNull()), "date")
        .otherwise("string")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values of each string column that occur in at least ``min_share`` of rows.

    The first pass finds candidates with a fixed-size frequent-items sketch, which has no false
    negatives. The second counts only those candidates, so the long tail is never shuffled.
    """
    sketch = df.stat.freqItems(list(columns), support=min_share / 2).first()
    candidates_df = df.select(
        *[
            null_unless_allowed(F.col(name), candidates).alias(name)
            for name, candidates in zip(columns, sketch)
        ]
    )
    value_counts = (
        candidates_df.unpivot([], list(columns), "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "_all_rows", F.sum("row_count").over(Window.partitionBy("key_column"))
        )
    )
    is_heavy_hitter = F.col("row_count") / F.col("_all_rows") >= min_share
    return value_counts.filter(F.col("key_value").isNotNull() & is_heavy_hitter).drop(
        "_all_rows"
    )

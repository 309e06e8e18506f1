"""Upserts and change feeds as plain DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import quoted
from larder.operators.columns import conform_to_schema, widen_schema
from larder.operators.joins import (
    join_dimension,
    null_safe_join_condition,
    without_keys,
)


def append_with_schema_evolution(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append the source to the target, adding source-only columns after the target's columns."""
    schema = widen_schema(target.schema, source.schema)
    return conform_to_schema(target, schema).union(conform_to_schema(source, schema))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the target with matched rows updated and unmatched source rows inserted.

    Matched rows take the source's values, including nulls, for ``update_columns`` (by default all
    source columns) and keep their other values. Source-only columns are added to the schema.
    Keys are compared with null-safe equality, so the merge is idempotent. Source keys must be
    unique.
    """
    schema = widen_schema(target.schema, source.schema)
    updated_names = {
        name.lower()
        for name in [
            *keys,
            *(source.columns if update_columns is None else update_columns),
        ]
    }
    target, source = conform_to_schema(target, schema), conform_to_schema(
        source, schema
    )
    if all(name.lower() in updated_names for name in schema.names):
        # Whole rows are replaced, so an anti join on the source keys is enough. The target is not
        # shuffled when those keys are small enough to broadcast.
        return without_keys(target, source, keys).union(source)

    def merge_column(name: str) -> Column:
        old = F.col(f"old.{quoted(name)}")
        new = F.col(f"new.{quoted(name)}")
        if name.lower() in updated_names:
            return F.when(_present("new"), new).otherwise(old).alias(name)
        return F.when(_present("old"), old).otherwise(new).alias(name)

    return _full_outer_join(target, source, keys).select(
        *map(merge_column, schema.names)
    )


def compute_change_feed(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change feed from ``before`` to ``after``. Both must have unique keys.

    ``change_type`` is ``insert`` for an added key and ``delete`` for a removed one. A key whose
    other columns changed produces one ``update_preimage`` row and one ``update_postimage`` row.
    """
    schema = widen_schema(after.schema, before.schema)
    old, new = (
        [F.col(f"{side}.{quoted(name)}") for name in schema.names]
        for side in ("old", "new")
    )

    def build_change(values: list[Column], change_type: str) -> Column:
        return F.struct(*values, F.lit(change_type).alias("change_type"))

    changes = (
        F.when(~_present("old"), F.array(build_change(new, "insert")))
        .when(~_present("new"), F.array(build_change(old, "delete")))
        .when(
            ~F.struct(*old).eqNullSafe(F.struct(*new)),
            F.array(
                build_change(old, "update_preimage"),
                build_change(new, "update_postimage"),
            ),
        )
    )
    joined_df = _full_outer_join(
        conform_to_schema(before, schema), conform_to_schema(after, schema), keys
    )
    return joined_df.select(F.inline(changes))


def compute_keyless_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the change feed of a keyless table as whole rows to ``insert`` or ``delete``.

    ``copies`` is the number of times a row is added or removed.
    """
    signed_df = append_with_schema_evolution(
        after.withColumn("copies", F.lit(1)), before.withColumn("copies", F.lit(-1))
    )
    columns = [quoted(name) for name in signed_df.columns if name != "copies"]
    net_changes = (
        signed_df.groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )
    change_type = F.when(F.col("copies") > 0, "insert").otherwise("delete")
    return net_changes.select(
        *columns, change_type.alias("change_type"), F.abs("copies").alias("copies")
    )


def find_keys_with_changed_min(
    before: DataFrame, after: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys whose minimum ``order_by`` tuple changed or that exist on only one side.

    Null keys are treated as equal. Partial aggregation means each task shuffles one row per key.
    """

    def tag_side(df: DataFrame, is_new: bool) -> DataFrame:
        values = F.struct(*map(quoted, order_by)).alias("_values")
        return df.select(*keys, values, F.lit(is_new).alias("_new"))

    old_min, new_min = (
        F.min(F.when(F.col("_new") == is_new, F.col("_values")))
        for is_new in (False, True)
    )
    grouped = tag_side(before, False).union(tag_side(after, True)).groupBy(*keys)
    return (
        grouped.agg(old_min.eqNullSafe(new_min).alias("_same"))
        .filter("NOT _same")
        .select(*keys)
    )


def find_merge_conflicts(
    source: DataFrame, target: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the duplicate and null keys that make a source unsafe to merge.

    ``version_count`` is the number of distinct ``value_columns`` combinations for a key, which
    distinguishes exact duplicates from conflicting rows.
    """
    versions = source.groupBy(key, *value_columns).agg(F.count("*").alias("copies"))
    conflicts = (
        versions.groupBy(key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col(key).isNull() | (F.col("row_count") > 1))
    )
    target_keys = target.select(key).distinct().withColumn("in_target", F.lit(True))
    problem = F.when(F.col(key).isNull(), "null_key").otherwise("repeated_key")
    return join_dimension(conflicts, target_keys, [key], {"in_target": False}).select(
        key, problem.alias("problem"), "row_count", "version_count", "in_target"
    )


def _full_outer_join(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    old_df, new_df = (df.withColumn("_present", F.lit(True)) for df in (old_df, new_df))
    return old_df.alias("old").join(
        new_df.alias("new"), null_safe_join_condition(keys, "old", "new"), "full"
    )


def _present(side: str) -> Column:
    return F.col(f"{side}._present").isNotNull()

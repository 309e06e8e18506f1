"""Schema and column operators for DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.text import quoted


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match a schema, resolving names case-insensitively.

    Missing columns are filled with nulls and extra columns are dropped.
    """
    columns_by_name = {name.lower(): F.col(quoted(name)) for name in df.columns}
    return df.select(
        *[
            columns_by_name.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in as_schema(schema)
        ]
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def widen_schema(schema: StructType, other: StructType) -> StructType:
    """Append the fields found only in ``other`` to the schema, and make all fields nullable."""
    existing_names = {name.lower() for name in schema.names}
    new_fields = [field for field in other if field.name.lower() not in existing_names]
    return StructType([*schema, *new_fields]).toNullable()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_opaque_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent the optimizer from inlining the expressions.

    Catalyst inlines an expression into every filter that references it, including the null checks
    it infers from joins, so an expensive parse would run several times per row. A generator acts as
    an optimization barrier, and this one yields exactly one row per input row.
    """
    fields = F.struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_columns = [quoted(name) for name in df.columns if name not in columns]
    output_columns = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough_columns, F.inline(F.array(fields))).select(
        *map(quoted, output_columns)
    )

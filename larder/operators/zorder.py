"""Z-order sort keys for data skipping on multiple columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

_MIN_BITS, _MAX_BITS = 4, 12
_ROWS_PER_CELL = 1_000
_SAMPLES_PER_RANK = 20


def with_zorder_key(
    df: DataFrame, columns: Sequence[str], output_column: str, row_count: int
) -> DataFrame:
    """Add a Z-order sort key that co-locates rows with similar values in all ``columns``.

    The key interleaves the bits of each value's quantile rank, so string and skewed columns carry
    the same weight as uniform numeric ones. Ranks come from a binary search over a bounded sample:
    each step halves a column's range and yields the next bit. Nulls rank lowest.
    """
    num_bits = _bits_per_column(row_count, len(columns))
    fraction = min(1.0, _SAMPLES_PER_RANK * 2**num_bits / max(row_count, 1))
    sample = df.select(*columns).sample(fraction=fraction, seed=0).toArrow()
    sorted_samples = {
        column: sample[column].drop_null().sort().to_pylist() for column in columns
    }
    rank_columns = {column: f"_rank_{index}" for index, column in enumerate(columns)}

    keyed_df = df.withColumns(
        dict.fromkeys([output_column, *rank_columns.values()], F.lit(0))
    )
    for step in range(num_bits):
        key = F.col(output_column).cast("bigint")
        updated_ranks = {}
        for column, rank_column in rank_columns.items():
            midpoints = _quantile_midpoints(
                sorted_samples[column], 2**step, df.schema[column].dataType
            )
            bit = F.when(F.col(column) >= F.get(midpoints, rank_column), 1).otherwise(0)
            key, updated_ranks[rank_column] = (
                key * 2 + bit,
                F.col(rank_column) * 2 + bit,
            )
        keyed_df = keyed_df.withColumns({output_column: key, **updated_ranks})
    return keyed_df.drop(*rank_columns.values())


def _bits_per_column(row_count: int, num_columns: int) -> int:
    """Choose enough bits per column that rows sharing a key are a small fraction of any file."""
    required_bits = (row_count // _ROWS_PER_CELL).bit_length() // num_columns
    return min(max(required_bits, _MIN_BITS), _MAX_BITS, 62 // num_columns)


def _quantile_midpoints(
    sorted_values: list, num_buckets: int, data_type: DataType
) -> Column:
    """Return the middle value of each equal-frequency bucket as a constant array."""
    positions = [
        (2 * index + 1) * len(sorted_values) // (2 * num_buckets)
        for index in range(num_buckets)
    ]
    midpoints = [sorted_values[position] for position in positions if sorted_values]
    return F.from_json(F.lit(json.dumps(midpoints, default=str)), ArrayType(data_type))

"""Position bitmaps that exclude rows from a Parquet scan without shuffling the remaining rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import semi_join

FILE_PATH_COLUMN = "_file"
_BLOCK_KEY = [FILE_PATH_COLUMN, "_block"]

# Each block's bitmap takes at most a kilobyte. Above this many blocks, use a shuffle join.
_MAX_BROADCAST_BLOCKS = 100_000


def build_position_bitmaps(
    scan: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build bitmaps that mark the rows of ``scan`` whose key occurs in ``others``.

    Bitmaps are keyed by ``FILE_PATH_COLUMN`` and block of 4,096 rows. The join is null-safe and
    carries only keys and row positions.
    """
    matched_df = semi_join(_with_row_positions(scan, *keys), others, keys)
    bitmap_words = matched_df.groupBy(*_BLOCK_KEY, "_word").agg(
        F.bit_or("_bit").alias("_bits")
    )
    bitmap = F.array(
        *[
            F.expr(f"bit_or(if(_word = {word_index}, _bits, 0))")
            for word_index in range(64)
        ]
    )
    return bitmap_words.groupBy(*_BLOCK_KEY).agg(bitmap.alias("_marks"))


def without_marked(scan: DataFrame, marks: DataFrame, blocks: int) -> DataFrame:
    """Filter out the rows of ``scan`` whose bit is set in the ``marks`` bitmaps.

    ``blocks`` is the number of blocks in ``marks`` and determines whether it is broadcast.
    """
    marks = F.broadcast(marks) if blocks <= _MAX_BROADCAST_BLOCKS else marks
    bitmap_word = F.coalesce(F.get("_marks", "_word"), F.lit(0))
    joined_df = _with_row_positions(scan, F.struct("*").alias("_row")).join(
        marks, _BLOCK_KEY, "left"
    )
    return joined_df.filter(bitmap_word.bitwiseAND(F.col("_bit")) == 0).select("_row.*")


def _with_row_positions(scan: DataFrame, *columns: Column | str) -> DataFrame:
    return scan.select(
        *columns,
        F.col("_metadata.file_path").alias(FILE_PATH_COLUMN),
        F.expr("_metadata.row_index DIV 4096").alias("_block"),
        F.expr("int(_metadata.row_index DIV 64 % 64)").alias("_word"),
        F.expr("shiftleft(1L, int(_metadata.row_index % 64))").alias("_bit"),
    )

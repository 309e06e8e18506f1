"""Fuzzy matching of strings within edit distance 1, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import wide_hash
from larder.operators.graph import build_edges_by_shared_key

_PATTERN_COLUMNS = ("pattern_1", "pattern_2")


def build_edges_within_one_edit(
    df: DataFrame, id_column: str, text_column: str, within: str
) -> DataFrame:
    """Build edges connecting ids that share a ``within`` value and are within edit distance 1.

    Ids in ``df`` must be unique. Each distinct string is expanded into patterns by replacing one
    code point with a wildcard or inserting a wildcard at one position. Two strings are one
    insertion, deletion or substitution apart if and only if they share a pattern, so candidates
    need no verification. Blocks also stay small: strings that share a pattern differ in one code
    point, so their number is bounded by the alphabet size.
    """
    distinct_texts = df.groupBy(within, text_column).agg(F.min(id_column).alias("high"))
    fuzzy_edges = _hash_edit_patterns(distinct_texts, text_column, within).select(
        "high", F.min("high").over(Window.partitionBy(*_PATTERN_COLUMNS)).alias("low")
    )
    exact_edges = build_edges_by_shared_key(df, id_column, [within, text_column])
    return exact_edges.unionByName(fuzzy_edges.filter("high > low"))


def _hash_edit_patterns(df: DataFrame, text_column: str, within: str) -> DataFrame:
    """Hash all wildcard patterns of each string, in time linear in its length.

    A pattern's hash is the XOR of its (code point, position) hashes. Positions count from the start
    before the wildcard and from the end after it, so prefix XORs yield every pattern's hash.
    """
    # Append a sentinel code point so that the final insertion position has a row.
    exploded_chars = F.posexplode(F.split(F.concat(text_column, F.lit(" ")), "")).alias(
        "at", "letter"
    )
    with_length_df = df.withColumn("last", F.length(text_column)).repartition("high")
    chars_df = with_length_df.select("high", within, "last", exploded_chars)
    forward_hashes = wide_hash(F.col(within), F.col("letter"), F.col("at"))
    backward_hashes = wide_hash(
        F.col(within), F.col("letter"), F.col("at") - F.col("last") - 1
    )
    char_window = Window.partitionBy("high").orderBy("at")
    preceding_window = char_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = char_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_insertion(forward_hash: Column, backward_hash: Column) -> Column:
        prefix_xor = F.coalesce(
            F.bit_xor(forward_hash.bitwiseXOR(backward_hash)).over(preceding_window),
            F.lit(0),
        )
        return F.bit_xor(backward_hash).over(full_window).bitwiseXOR(prefix_xor)

    insertions_df = chars_df.withColumns(
        dict(
            zip(_PATTERN_COLUMNS, map(hash_insertion, forward_hashes, backward_hashes))
        )
    )
    substitution_hashes = [
        F.col(name).bitwiseXOR(char_hash).alias(name)
        for name, char_hash in zip(_PATTERN_COLUMNS, backward_hashes)
    ]
    patterns = F.array(F.struct(*_PATTERN_COLUMNS), F.struct(*substitution_hashes))
    pattern_count = F.when(F.col("at") < F.col("last"), 2).otherwise(1)
    return insertions_df.select("high", F.inline(F.slice(patterns, 1, pattern_count)))

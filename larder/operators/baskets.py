"""Exact co-occurrence counts of frequent item pairs for market basket analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_dimension
from larder.operators.ranking import top_k
from larder.session import materialize

# Each basket in the prefix filter needs one bit of a positive 64-bit integer.
_MAX_SKEWED_BASKETS = 63


def frequent_pairs(
    items_df: DataFrame,
    basket_keys: Sequence[str],
    item_column: str,
    min_baskets: int,
    block_size: int = 256,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose ``pair_baskets`` count is at least ``min_baskets``.

    ``items_df`` must have one row per basket and item, with no nulls. It is read several times.

    Baskets with more than ``block_size`` items skew the self-join, since one can produce more pairs
    than all others combined. Three steps reduce the skew without losing any frequent pair:

    1. Drop items that appear in too few baskets to be part of a frequent pair.
    2. Among the largest baskets, exclude each item from the first ``min_baskets - 1`` containing
       it. A frequent pair still joins in its smallest common basket, and two bitmasks recover the
       other baskets it shares. This is the prefix filter of Chaudhuri et al., "A Primitive Operator
       for Similarity Joins in Data Cleaning" (2006).
    3. Split the remaining items of each large basket into blocks processed by different tasks.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    basket_keys = list(basket_keys)
    items_df = items_df.select(*basket_keys, F.col(item_column).alias("item"))
    large_baskets_df = materialize(
        _find_large_baskets(items_df, basket_keys, block_size)
    )
    if large_baskets_df.isEmpty():
        pairs_df = _count_pairs(items_df, items_df, basket_keys, F.lit(0))
    else:
        pruned_df = materialize(
            _prune_basket_items(items_df, large_baskets_df, basket_keys, min_baskets)
        )
        pruned_count = F.expr("bit_count(a.giants & b.giants & (a.aside | b.aside))")
        pairs_df = _count_pairs(
            *_assign_blocks(pruned_df, basket_keys, block_size),
            [*basket_keys, "block"],
            pruned_count
        )
    return pairs_df.filter(F.col("pair_baskets") >= min_baskets)


def _find_large_baskets(
    items_df: DataFrame, basket_keys: list[str], block_size: int
) -> DataFrame:
    sizes_df = items_df.groupBy(*basket_keys).agg(F.count("*").alias("size"))
    return sizes_df.filter(F.col("size") > block_size)


def _prune_basket_items(
    items_df: DataFrame,
    large_baskets_df: DataFrame,
    basket_keys: list[str],
    min_baskets: int,
) -> DataFrame:
    """Drop infrequent items and apply the prefix filter.

    Adds two bitmasks per item: ``giants`` marks the skewed baskets that contain it, and ``aside``
    marks those it was pruned from.
    """
    ranked_df = top_k(
        large_baskets_df, _MAX_SKEWED_BASKETS, [F.desc("size"), *basket_keys]
    )
    skewed_baskets_df = ranked_df.select(
        *basket_keys, F.expr("shiftleft(1L, position - 1)").alias("bit")
    )
    flagged_df = join_dimension(items_df, skewed_baskets_df, basket_keys)
    pruned_bits = F.slice(F.array_sort(F.collect_list("bit")), 1, min_baskets - 1)
    item_stats_df = flagged_df.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.coalesce(F.bit_or("bit"), F.lit(0)).alias("giants"),
        F.aggregate(
            pruned_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc + bit
        ).alias("aside"),
    )
    frequent_df = join_dimension(
        flagged_df,
        item_stats_df.filter(F.col("baskets") >= min_baskets),
        ["item"],
        how="inner",
    )
    pruned_df = frequent_df.filter("bit IS NULL OR (bit & aside) = 0")
    return pruned_df.select(*basket_keys, "item", "giants", "aside")


def _assign_blocks(
    items_df: DataFrame, basket_keys: list[str], block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a self-join salted by ``block``.

    The left replicates each item to all blocks of its basket; the right hashes it to one block.
    """
    sized_df = join_dimension(
        items_df,
        _find_large_baskets(items_df, basket_keys, block_size),
        basket_keys,
        {"size": 1},
    )
    num_blocks = F.ceil(F.col("size") / block_size)
    all_blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), num_blocks - 1))
    hashed_block = F.pmod(F.xxhash64("item"), num_blocks)
    return sized_df.withColumn("block", all_blocks), sized_df.withColumn(
        "block", hashed_block
    )


def _count_pairs(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], pruned_count: Column
) -> DataFrame:
    """Count co-occurrences of each pair ``item_a < item_b``, adding back ``pruned_count``."""
    # Force a sort-merge join, since compressed input can look small enough to broadcast.
    joined_df = (
        left_df.alias("a")
        .hint("merge")
        .join(right_df.alias("b"), join_keys)
        .filter("a.item < b.item")
    )
    by_pair = joined_df.groupBy(
        F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")
    )
    return by_pair.agg((F.count("*") + F.max(pruned_count)).alias("pair_baskets"))

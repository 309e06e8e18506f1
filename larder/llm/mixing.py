"""Resample data sources to match target mixture weights.

Each source is repeated for as many full epochs as fit within its target size. The remainder is
filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets
an exponentially distributed key divided by its quality, and documents are selected in key order
until the target is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import materialize_narrow
from larder.operators.joins import join_dimension
from larder.operators.ranking import with_running_totals

MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating a budget of ``share`` times the corpus size across sources.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a
    sequence that is cycled over the sources in code point order, nulls last. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Expects ``doc_id``, ``source``, ``size`` and ``quality`` columns. Returns each input row as the
    struct ``document``, with ``size``, ``source_size``, its source's ``target``, ``copies`` and
    ``taken`` (copies times size). Documents are never split, so a source can miss its target by up
    to half a document.

    A null source is treated as a separate source. Rows with a null or zero size are never selected,
    and null or lower qualities are raised to ``MIN_QUALITY``. Sampling is deterministic because
    keys are hashed from the seed, id, size and quality. Rows that match on these values are sampled
    together as one document.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    rows = documents.select(
        F.struct("*").alias("document"),
        _source_key(F.col("source")).alias("source_key"),
        size.alias("size"),
        _sampling_key(config.seed).alias("key"),
    )
    key_sizes = materialize_narrow(
        rows.groupBy("source_key", "key").agg(F.sum("size").alias("size"))
    )
    sources = key_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    plan = materialize_narrow(
        _with_cutoffs(materialize_narrow(_with_targets(sources, config)), key_sizes)
    )

    sampled = F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("epochs") + sampled).otherwise(0)
    return join_dimension(rows, plan, ["source_key"]).select(
        "document",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def _source_key(source: Column) -> Column:
    """Build a non-null string join key that sorts by source name, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _sampling_key(seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "size", "quality"), 12
    )
    quality = F.nanvl(F.col("quality").cast("double"), F.lit(0.0))
    return -F.log((hash_bits + 0.5) / 2**52) / F.greatest(quality, F.lit(MIN_QUALITY))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(*[_source_key(F.lit(name)) for name in weights])
        weight_map = F.map_from_arrays(
            source_keys, F.lit(list(map(float, weights.values())))
        )
        weight = F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        return sources.withColumn("weight", weight)
    ranked = with_running_totals(sources, [], ["source_key"], {"rank": F.lit(1)})
    index = ((F.col("running_rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, F.lit(list(map(float, weights)))[index].alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` size and number of full ``epochs`` using water-filling.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming that all
    earlier ones are capped gives a candidate level (allocation per unit weight) for the rest. The
    actual level is the maximum of these candidates.
    """
    cap = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    order_by = [F.try_divide(cap, weight).asc_nulls_last(), "source_key"]
    measures = {"size": F.col("source_size"), "weight": weight}
    cumulative = with_running_totals(
        _with_weights(sources, config.weights), [], order_by, measures
    )

    preceding_caps = F.col("running_size") * config.max_epochs - cap
    remaining_budget = F.col("total_size") * config.share - preceding_caps
    level = F.try_divide(
        remaining_budget, F.col("total_weight") - F.col("running_weight") + weight
    )
    (max_level,) = cumulative.filter(weight > 0).agg(F.max(level)).first()
    target = F.least(cap.cast("double"), weight * (max_level or 0.0))
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    return cumulative.select(
        *sources.columns, target.alias("target"), epochs.alias("epochs")
    )


def _with_cutoffs(sources: DataFrame, key_sizes: DataFrame) -> DataFrame:
    """Add ``cutoff``, the largest sampling key that brings each source closer to its target.

    Prefix sums are computed over slices of each source, so a large source spans many tasks.
    """
    cumulative = with_running_totals(
        key_sizes, ["source_key"], ["key"], {"size": F.col("size")}
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    selected = join_dimension(cumulative, sources, ["source_key"]).filter(
        F.col("running_size") - F.col("size") / 2 < remainder
    )
    cutoffs = selected.groupBy("source_key").agg(F.max("key").alias("cutoff"))
    return join_dimension(sources, cutoffs, ["source_key"])

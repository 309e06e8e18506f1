"""Near-duplicate detection using MinHash LSH and exact Jaccard similarity.

Buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each member of an LSH bucket is compared with the bucket's pivot (smallest id) on their full
   shingle sets. This resolves every bucket whose members end up in one connected component.
3. Members of the remaining buckets go through an exact similarity join, prefix-filtered on their
   rarest shingles. Only cross-component pairs that can still meet the threshold are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.batches import (
    sizes_to_offsets,
    expand_struct,
    to_list_array,
    apply_arrow_batched,
    to_struct_array,
    text_or_empty,
)
from larder.llm.minhash import (
    CirculantMinHash,
    required_band_count,
    set_digests,
    shingle_sets,
)
from larder.llm.storage import materialize_rows, materialize_narrow
from larder.operators.graph import contract_to_stars
from larder.operators.joins import join_dimension
from larder.operators.ranking import top_k
from larder.session import overriding

_PIVOT_GROWTH = 8
_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.
    ``miss_chance`` is the LSH false negative rate at the threshold; more similar pairs are missed
    less often.
    """

    percent: int = 80
    shingle_words: int = 5
    rows_per_band: int = 5
    miss_chance: float = 1e-6

    def minhash(self) -> CirculantMinHash:
        bands = required_band_count(
            self.percent / 100, self.rows_per_band, self.miss_chance
        )
        return CirculantMinHash(bands, self.rows_per_band)


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in the component. Input columns other than ``doc_id`` and ``text`` are ignored.

    Texts that are null or contain no words never match, and long texts are not truncated. Rows with
    the same id share a component and can match through any of their texts. Rows with a null id get
    a null component.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    signatures = materialize_rows(_compute_signatures(texts, config))
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("first"))
    exact_groups = materialize_narrow(
        join_dimension(eligible, canonical_ids, ["digest"]).drop("digest", "n_shingles")
    )

    collisions = materialize_narrow(
        _find_bucket_collisions(exact_groups.filter("doc_id = first"))
    )
    sets = _materialize_shingle_sets(texts, collisions, config)
    pairs = collisions.filter("doc_id > pivot").select("doc_id", "pivot").distinct()
    edges = _verify_candidate_pairs(pairs, sets, config).union(
        exact_groups.select("doc_id", "first")
    )
    stars = contract_to_stars(edges)

    unresolved = join_dimension(
        sets, _find_unresolved_documents(collisions, stars), ["doc_id"], how="left_semi"
    )
    stars = _link_by_prefix_filter(unresolved, stars, config)
    return _with_components(signatures.select("doc_id", "n_shingles"), stars)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each component.

    If several rows share that id, the one whose JSON representation sorts first is kept. Rows with
    a null id are always kept.
    """
    groups = group_near_duplicates(documents, config).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy(
        "doc_id", F.expr("doc_id = component_id").alias("kept")
    ).count()
    duplicates = materialize_narrow(id_counts.filter("NOT kept OR count > 1"))
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    unique_rows = rows.join(duplicates.select("doc_id"), "doc_id", "left_anti")
    tied_rows = rows.join(
        materialize_rows(duplicates.filter("kept")), "doc_id", "left_semi"
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated).select("row.*")


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    minhash = config.minhash()
    width = config.shingle_words

    def hash_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, width)
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            digest=set_digests(sets),
            buckets=to_list_array(
                minhash.buckets(sets).ravel(), np.arange(len(sets) + 1) * minhash.bands
            ),
        )

    schema = "n_shingles long, digest binary, buckets array<long>"
    return texts.select(
        "doc_id", expand_struct(apply_arrow_batched(hash_batch, schema, F.col("text")))
    )


def _materialize_shingle_sets(
    texts: DataFrame, collisions: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Materialize the distinct ``shingles`` sets of documents with an LSH bucket collision.

    These are a small fraction of the corpus. If their ids are too large to broadcast but within
    Spark's runtime Bloom filter limit, most other texts are filtered out before the shuffle. Spark
    only injects that filter if the ids come from a filtered scan.
    """
    width = config.shingle_words

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, width)
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64), sizes_to_offsets(list(map(len, sets)))
        )
        return to_struct_array(digest=set_digests(sets), shingles=shingles)

    shingle_cols = expand_struct(
        apply_arrow_batched(
            shingle_batch, "digest binary, shingles array<long>", F.col("text")
        )
    )
    candidate_ids = materialize_narrow(collisions.groupBy("doc_id").count()).filter(
        "count > 0"
    )
    candidates = texts.join(candidate_ids, "doc_id", "left_semi")
    with overriding(texts.sparkSession, _BLOOM_FILTER_CONF):
        return materialize_rows(
            candidates.select("doc_id", shingle_cols).dropDuplicates(
                ["doc_id", "digest"]
            )
        )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with the bucket's smallest id as ``pivot``."""
    members = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("members")
    )
    return join_dimension(
        members, buckets.filter("members > 1"), ["bucket"], how="inner"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (``doc_id``, ``pivot``) pairs whose exact Jaccard similarity meets the threshold."""
    doc_shingles = sets.select("doc_id", "shingles")
    joined = pairs.join(doc_shingles, "doc_id").join(
        doc_shingles.toDF("pivot", "others"), "pivot"
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("others")
    meets_threshold = (100 + config.percent) * overlap >= config.percent * total_size
    return joined.filter(meets_threshold).select("doc_id", "pivot")


def _with_components(df: DataFrame, stars: DataFrame) -> DataFrame:
    joined = df.join(stars.toDF("doc_id", "low"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("low", "doc_id")).drop("low")


def _find_unresolved_documents(collisions: DataFrame, stars: DataFrame) -> DataFrame:
    """Return the ids in buckets that span multiple components and still have unverified pairs."""
    collisions = collisions.filter("members > 2")
    is_mixed = (F.min("component_id") < F.max("component_id")).alias("mixed")
    buckets = (
        _with_components(collisions, stars)
        .groupBy("bucket")
        .agg(is_mixed)
        .filter("mixed")
    )
    unresolved = join_dimension(collisions, buckets, ["bucket"], how="left_semi")
    return materialize_narrow(unresolved.select("doc_id").distinct())


def _link_by_prefix_filter(
    sets: DataFrame, stars: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge all components connected by a matching pair in ``sets``.

    Each iteration picks a few postings per shingle as pivots, compares them with that shingle's
    postings in other components, and removes them from the index. Pivots come from the smallest
    components first, which leaves the members of a large duplicate cluster with no candidates to
    compare against.
    """
    postings = materialize_narrow(
        _filter_active_entries(
            materialize_narrow(_build_prefix_index(sets, config)), stars
        )
    )
    pivots_per_shingle = 2
    while not postings.isEmpty():
        order_by = ["component_size", F.desc("reach"), "doc_id", "size"]
        with_sizes = _with_component_sizes(postings, stars)
        pivots = materialize_narrow(
            top_k(with_sizes, pivots_per_shingle, order_by, ["shingle"])
        )
        edges = materialize_narrow(
            _verify_candidate_pairs(
                _generate_candidate_pairs(postings, pivots), sets, config
            )
        )
        if not edges.isEmpty():
            stars = contract_to_stars(stars.union(edges))
        remaining = postings.join(
            pivots, ["shingle", "doc_id", "size", "reach"], "left_anti"
        )
        postings = materialize_narrow(_filter_active_entries(remaining, stars))
        pivots_per_shingle *= _PIVOT_GROWTH
    return stars


def _build_prefix_index(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build an inverted index of the shingles that could be the rarest a set shares with a match.

    Given the rarest shared shingle, the overlap can contain only that shingle and more frequent
    ones. Their count determines ``reach``, the upper bound on the size of a matching set.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select(
        "doc_id", F.hash("digest").alias("variant"), size, F.explode("shingles")
    )
    postings = postings.withColumnRenamed("col", "shingle")
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = join_dimension(
        postings, shared_shingles, ["shingle"], how="inner"
    ).withColumn("shareable", F.row_number().over(frequency_window).cast("long"))
    percent = config.percent
    max_match_size = F.expr(f"shareable * {100 + percent} DIV {percent} - size").alias(
        "reach"
    )
    in_prefix = 100 * F.col("shareable") >= percent * F.col("size")
    return ranked.filter(in_prefix).select("shingle", "doc_id", "size", max_match_size)


def _filter_active_entries(postings: DataFrame, stars: DataFrame) -> DataFrame:
    """Keep postings whose shingle spans multiple components and that pass the set size filter."""
    postings = _with_components(postings, stars)
    shingle_stats = postings.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("mixed"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    joined = join_dimension(
        postings, shingle_stats.filter("mixed"), ["shingle"], how="inner"
    )
    return joined.filter("reach >= least_size AND size <= most_reach").select(
        *postings.columns
    )


def _with_component_sizes(postings: DataFrame, stars: DataFrame) -> DataFrame:
    sizes = stars.groupBy("low").count().toDF("component_id", "component_size")
    return join_dimension(postings, sizes, ["component_id"], {"component_size": 0})


def _generate_candidate_pairs(postings: DataFrame, pivots: DataFrame) -> DataFrame:
    join_condition = F.expr(
        "entry.shingle = pivot.shingle AND entry.component_id != pivot.component_id "
        "AND entry.size <= pivot.reach AND pivot.size <= entry.reach"
    )
    joined = postings.alias("entry").join(pivots.alias("pivot"), join_condition)
    ids = ("entry.doc_id", "pivot.doc_id")
    return joined.select(
        F.greatest(*ids).alias("doc_id"), F.least(*ids).alias("pivot")
    ).distinct()

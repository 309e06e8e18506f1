"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

Split two vectors into segments of ``L`` components. Their squared distance is at least ``L`` times
the sum of squared differences of the segments' means and standard deviations. The same statistics
give the vector norms, so this lower bound on the distance yields an upper bound on the inner
product: ``L * sum(mean * mean' + std * std')``. Shorter segments give tighter bounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import materialize_rows
from larder.operators.ranking import top_k

SEGMENT_LENGTHS = (16, 4, 2)
BLOCK_COMPONENTS = 1 << 21

_INT64_INFO = np.iinfo(np.int64)
# Bounds are raised by this fraction of the product of the norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Batch sizes are chosen so that the query-candidate bounds fit in the CPU cache.
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 2048


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    vector = vector.cast("array<double>")
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(all_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped, and ids are deduplicated by keeping the greatest vector. Shorter vectors
    are zero-padded. Scores are clamped to the int64 range. The result is empty if either input is.

    Each pair of query and candidate blocks is processed in one task, so nothing is broadcast.
    A block holds at most roughly ``block_components`` values, regardless of vector dimension.
    """
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    queries, n_query_blocks = _assign_blocks(
        queries, "query_block", block_components, least=1
    )
    candidates, n_candidate_blocks = _assign_blocks(
        candidates,
        "candidate_block",
        block_components,
        least=parallelism // n_query_blocks,
    )

    def replicate(rows: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
        return rows.withColumn(
            block_col, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )

    block_keys = ("query_block", "candidate_block")
    matches = (
        replicate(queries, "candidate_block", n_candidate_blocks)
        .groupBy(*block_keys)
        .cogroup(
            replicate(candidates, "query_block", n_query_blocks).groupBy(*block_keys)
        )
        .applyInArrow(
            lambda query_table, candidate_table: _search_block_pair(
                query_table, candidate_table, k
            ),
            "query_id long, vec_id long, score long",
        )
    )
    top_matches = top_k(matches, k, [F.desc("score"), "vec_id"], per=["query_id"])
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return per-vector statistics whose inner products upper-bound those of the vectors."""
    padded = np.pad(
        vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % segment_length)]
    )
    segments = padded.reshape(len(vectors), -1, segment_length)
    statistics = np.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )
    return np.column_stack(
        [statistics, np.sqrt(_ROUNDING_TOLERANCE) * np.linalg.norm(padded, axis=1)]
    )


@dataclass(frozen=True)
class VectorBlock:
    """Vectors (rows of ``values``) with their ids, Euclidean ``norms`` and per-level statistics."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Self:
        levels = [segment_statistics(values, length) for length in SEGMENT_LENGTHS]
        return cls(ids, values, np.linalg.norm(values.astype(float), axis=1), levels)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice) -> Self:
        levels = [level[rows] for level in self.levels]
        return type(self)(self.ids[rows], self.values[rows], self.norms[rows], levels)


def prune_candidates(
    queries: VectorBlock, candidates: VectorBlock, needed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices of the pairs whose bounds all reach the ``needed`` score.

    Each finer level checks only the candidates that passed the coarser ones for at least one query.
    """
    pair_mask = queries.ids[:, None] != candidates.ids
    remaining_idx = np.arange(len(candidates))
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        pair_mask &= (
            query_stats @ candidate_stats.take(remaining_idx, axis=0).T
            >= needed[:, None]
        )
        active_cols = np.flatnonzero(pair_mask.any(axis=0))
        pair_mask = pair_mask.take(active_cols, axis=1)
        remaining_idx = remaining_idx[active_cols]
    query_idx, col_idx = np.divmod(
        np.flatnonzero(pair_mask), max(len(remaining_idx), 1)
    )
    return query_idx, remaining_idx[col_idx]


def find_top_k_matches(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> np.ndarray:
    """Return each query's top ``k`` matches as (query id, candidate id, score) rows.

    Candidates must be sorted by id. They are scanned in tiles, using each query's current k-th
    best score as the pruning threshold for the next tile.
    """
    best = np.empty((0, 3), np.int64)
    thresholds = np.full(len(queries), -np.inf)
    for tile_slice in _growing_tiles(len(candidates), first_width=k + 1):
        tile = candidates[tile_slice]
        query_idx, candidate_idx = prune_candidates(queries, tile, thresholds)
        scores = _exact_inner_products(queries, query_idx, tile, candidate_idx)
        hits = np.flatnonzero(scores >= thresholds[query_idx])
        matches = np.column_stack(
            [query_idx[hits], tile.ids[candidate_idx[hits]], scores[hits]]
        )
        best = np.concatenate([best, matches])
        best = best[np.lexsort([best[:, 1], ~best[:, 2], best[:, 0]])]
        rank = np.arange(1, len(best) + 1) - np.searchsorted(best[:, 0], best[:, 0])
        thresholds[best[rank == k, 0]] = best[rank == k, 2]
        best = best[rank <= k]
    return np.column_stack([queries.ids[best[:, 0]], best[:, 1:]])


def _growing_tiles(size: int, first_width: int) -> Iterator[slice]:
    """Yield tile slices, starting small because pruning is weak until some scores are known."""
    start = 0
    while start < size:
        end = start + max(first_width, min(start, _CANDIDATES_AT_ONCE))
        yield slice(start, end)
        start = end


def _assign_blocks(
    rows: DataFrame, block_col: str, block_size: int, least: int
) -> tuple[DataFrame, int]:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    rows = materialize_rows(
        valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    n_vectors, max_dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(n_vectors * (max_dim or 1) // block_size + 1, least)
    return (
        rows.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _search_block_pair(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    matches = [np.empty((0, 3), np.int64)]
    if len(query_table) and len(candidate_table):
        tables = (query_table, candidate_table.sort_by("vec_id"))
        combined = pa.concat_tables(
            [table.select(["vec_id", "vector"]) for table in tables]
        )
        block = VectorBlock.of(
            combined["vec_id"].to_numpy(),
            _to_matrix(combined["vector"].combine_chunks()),
        )
        queries = block[: len(query_table)]
        candidates = block[len(query_table) :]
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            matches.append(
                find_top_k_matches(
                    queries[start : start + _QUERIES_AT_ONCE], candidates, k
                )
            )
    return pa.table(list(np.concatenate(matches).T), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_inner_products(
    queries: VectorBlock,
    query_idx: np.ndarray,
    candidates: VectorBlock,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, using arbitrary precision only for pairs that may overflow."""
    idx_by_query = np.split(
        candidate_idx, np.searchsorted(query_idx, np.arange(1, len(queries)))
    )
    pairs = zip(queries.values, idx_by_query, strict=True)
    scores = np.concatenate(
        [candidates.values.take(idx, axis=0) @ query for query, idx in pairs]
    )
    may_overflow = np.flatnonzero(
        queries.norms[query_idx] * candidates.norms[candidate_idx] > _INT64_INFO.max / 2
    )
    for i in may_overflow:
        query, candidate = (
            queries.values[query_idx[i]],
            candidates.values[candidate_idx[i]],
        )
        exact_score = query.astype(object) @ candidate.astype(object)
        scores[i] = max(_INT64_INFO.min, min(exact_score, _INT64_INFO.max))
    return scores

"""Tests for top-k vector search against brute-force pairwise scoring."""

import numpy as np
import pytest

from larder.llm.queries import nearest_embeddings
from larder.llm.vector_search import (
    VectorBlock,
    find_top_k_matches,
    prune_candidates,
    top_inner_products,
)
from tests.comparison import assert_same_rows
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import (
    run_table_reference_sql,
    with_clashing_columns,
    write_tables,
)


def brute_force_neighbours(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    def score(a: list[int], b: list[int]) -> int:
        return max(-(2**63), min(sum(x * y for x, y in zip(a, b)), 2**63 - 1))

    matches = []
    for query_id, query in vectors.items():
        candidates = sorted(
            (-score(query, v), i) for i, v in vectors.items() if i != query_id
        )
        matches += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(candidates[:k], 1)
        ]
    return matches


def test_sample_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    expected = run_table_reference_sql("nearest_embeddings", "embeddings", data_dir)
    assert_same_rows(nearest_embeddings(spark, str(data_dir)), expected)


def test_edge_case_vectors_match_brute_force_across_blocks():
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-3, 4, (150, 7)).tolist())
    )
    vectors |= dict.fromkeys(range(200, 260), [1] * 7)
    vectors |= {
        -1: [],
        -2: [5],
        -3: [0] * 9,
        -4: [2**62] * 7,
        -5: [-(2**63)] * 7,
        -6: [2**53 + 1],
    }
    ignored_rows = [
        (None, [9] * 7),
        (300, None),
        (301, [9, None]),
        (200, [1] * 7),
        (201, [0, 9]),
    ]
    vectors_df = make_df(
        "vec_id long, vector array<long>", [*vectors.items(), *ignored_rows]
    )
    vectors_df = with_clashing_columns(vectors_df)
    matches_df = top_inner_products(vectors_df, vectors_df, 3, block_components=80 * 9)
    assert row_multiset(matches_df) == row_multiset(brute_force_neighbours(vectors, 3))


def test_skips_invalid_embeddings_and_allows_fewer_than_k_matches(spark, tmp_path):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        *zip(range(100, 600, 100), invalid_embeddings),
    ]
    matches_df = nearest_embeddings(spark, write_tables(tmp_path, embeddings=rows))
    assert row_multiset(matches_df) == row_multiset([(0, 1, 1, 511 * 1024)])


@pytest.mark.parametrize("dimensions", [64, 50])
def test_upper_bounds_hold_and_prune_candidates(dimensions):
    vectors = (
        np.random.default_rng(1).integers(-9, 10, (3000, dimensions)).cumsum(axis=1)
    )
    block = VectorBlock.of(np.arange(3000), vectors)
    scores = vectors @ vectors[0]
    coarse_bounds, medium_bounds, fine_bounds = (
        level @ level[0] for level in block.levels
    )
    assert (coarse_bounds >= medium_bounds).all() and (
        medium_bounds >= fine_bounds
    ).all()
    assert (fine_bounds >= scores).all()
    top_indices = np.argsort(scores[1:])[-10:] + 1
    _, candidate_indices = prune_candidates(
        block[:1], block, needed=scores[top_indices[:1]]
    )
    assert {*top_indices} <= {*candidate_indices} and len(candidate_indices) < 100


@pytest.mark.parametrize("k", [1, 10, 3000])
def test_tiled_search_with_ties_matches_full_sort(k):
    vectors = np.random.default_rng(2).integers(-1, 2, (7000, 6))
    block = VectorBlock.of(np.arange(7000), vectors)
    expected = []
    for query_id, scores in enumerate(vectors[:20] @ vectors.T):
        ranked_ids = np.argsort(-scores, kind="stable")
        expected += [
            [query_id, match_id, scores[match_id]]
            for match_id in ranked_ids[ranked_ids != query_id][:k]
        ]
    assert find_top_k_matches(block[:20], block, k).tolist() == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert nearest_embeddings(spark, write_tables(tmp_path)).collect() == []

"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pytest

from larder.llm.minhash import CirculantMinHash
from larder.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from larder.llm.queries import near_duplicate_groups
from larder.llm.words import mix64
from tests.comparison import assert_same_rows
from tests.helpers import row_multiset
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_words,
    run_table_reference_sql,
    split_words,
    write_tables,
)


def brute_force_duplicate_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = split_words((text or "").encode().lower().decode())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and None not in (a, b)
            and 100 * overlap >= threshold_pct * len(shingles_a | shingles_b)
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-threshold edited copies, a sliding-window chain, and texts sharing a passage."""
    rng, word_lists = random.Random(0), []
    for cluster in range(3):
        for _ in range(50):
            words = generate_words(120, cluster)[rng.randint(0, 6) :]
            for offset in rng.sample(range(0, 110, 11), rng.randint(1, 3)):
                words[-offset - 1] = rng.choice("ABCDEFGH")
            word_lists.append(words)
    word_lists += [
        generate_words(400, "chain")[start : start + 100] for start in range(0, 280, 7)
    ]
    word_lists += [
        generate_words(60, "passage") + generate_words(n % 20, n) for n in range(50)
    ]
    ids = rng.sample(range(100, 1000), len(word_lists))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, word_lists)]


def test_sample_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = run_table_reference_sql("near_duplicate_groups", "documents", data_dir)
    assert_same_rows(near_duplicate_groups(spark, str(data_dir)), expected)


def test_edge_cases_and_clusters_match_brute_force():
    words = generate_words(104, "edge")
    at_threshold = [(50, " ".join(words)), (51, " ".join(words[:89]).upper())]
    below_threshold = [
        (52, " ".join(words[16:])),
        (53, "É b"),
        (54, "é B"),
        (55, "É\nB"),
    ]
    rows = [
        *edge_case_rows(),
        *at_threshold,
        *below_threshold,
        *make_near_duplicate_rows(),
    ]
    expected = brute_force_duplicate_groups(rows, 85)
    assert {(51, 85, 50), (52, 84, 52), (54, 1, 54), (55, 1, 53)} <= set(expected)
    assert row_multiset(
        group_near_duplicates(documents(rows), SimilarityConfig(85))
    ) == row_multiset(expected)


def test_matches_brute_force_when_all_documents_share_one_bucket():
    class SingleBucketMinHash(CirculantMinHash):
        def buckets(self, sets):
            return np.zeros((len(sets), 1), np.int64)

    @dataclass(frozen=True)
    class SingleBucketConfig(SimilarityConfig):
        def minhash(self):
            return SingleBucketMinHash(1, 1)

    rows = make_near_duplicate_rows()
    assert row_multiset(
        group_near_duplicates(documents(rows), SingleBucketConfig(80))
    ) == row_multiset(brute_force_duplicate_groups(rows, 80))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    expected = [(1, "a b"), (3, "c"), (4, None), (5, None), (None, "c"), (None, "c")]
    docs_df = documents([*expected, (2, "A  B"), (1, "a b"), (3, "d")])
    assert row_multiset(drop_near_duplicates(docs_df)) == row_multiset(
        documents(expected)
    )


@pytest.mark.parametrize("size", [20, 3000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    minhash = CirculantMinHash(bands=40, rows_per_band=5)
    unions = mix64(np.arange(50 * size)).reshape(50, size)
    offset = size // 10
    matches = [
        minhash.signature(union[offset:]) == minhash.signature(union[:-offset])
        for union in unions
    ]
    assert np.mean(matches) == pytest.approx(0.8, abs=0.015)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert near_duplicate_groups(spark, write_tables(tmp_path)).collect() == []

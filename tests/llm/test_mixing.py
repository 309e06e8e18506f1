"""Tests for source mixing targets (against an iterative reference) and sampling probabilities."""

import random
from collections import defaultdict
from itertools import cycle

import pytest

from larder.llm.mixing import MixConfig, mix_sources
from larder.llm.queries import source_mix
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
    write_tables,
)

SCHEMA = "doc_id long, source string, size long, quality double"


def reference_mixing_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_edge_case_mix_is_within_half_a_document_of_each_target(spark, tmp_path):
    rng = random.Random(0)
    doc_counts = {
        "": 3,
        "Z": 400,
        "a": 40,
        "b": 900,
        "～": 200,
        "\U0001f642": 120,
        None: 300,
    }
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(rng.randint(0, 200), n), name)
        for n, name in enumerate(sources, 100)
    ]
    rows += [(*row, "odd") for row in edge_case_rows()] + [(99, None, "wordless")]
    sizes = defaultdict(list)
    for _, text, source in rows:
        sizes[source].append(len(split_words(text)))
    targets = reference_mixing_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )

    document_rows = [
        (doc_id, text, None, source, None) for doc_id, text, source in rows
    ]
    mixed_rows = source_mix(
        spark, write_tables(tmp_path, documents=document_rows)
    ).collect()
    assert row_multiset(row[:2] for row in mixed_rows) == row_multiset(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        epochs = target // max(sum(sizes[source]), 1)
        assert {row.source_size for row in source_rows} == {sum(sizes[source])}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )
        assert all(
            epochs <= row.copies <= min(epochs + 1, 3)
            for row in source_rows
            if row.size
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)


def test_sampling_is_quality_weighted_and_deterministic_per_seed():
    docs_df = make_df(
        SCHEMA, [(n, "web", 10, 4.0 if n % 2 else 1.0) for n in range(20_000)]
    )

    def sample_ids(df, seed: int) -> set[int]:
        mixed_df = mix_sources(df, MixConfig({"web": 1}, share=0.05, seed=seed))
        return {
            row.doc_id
            for row in mixed_df.filter("copies = 1").select("document.doc_id").collect()
        }

    selected_ids = sample_ids(docs_df, seed=0)
    assert len(selected_ids) == 1000
    assert sum(n % 2 for n in selected_ids) == pytest.approx(795, abs=40)
    assert (
        sample_ids(docs_df.repartition(5), seed=0)
        == selected_ids
        != sample_ids(docs_df, seed=1)
    )


def test_applies_explicit_weights_and_handles_invalid_size_and_quality():
    rows = [
        (1, "books", 10, None),
        (1, "books", 10, None),
        (2, "books", None, 1.0),
        (3, None, 30, float("nan")),
        (4, None, 30, -1.0),
        (5, "unnamed", 100, 1.0),
    ]
    mixed_df = mix_sources(
        with_clashing_columns(make_df(SCHEMA, rows)), MixConfig({"books": 9, None: 1})
    )
    assert row_multiset(
        mixed_df.select("document.doc_id", "target", "copies")
    ) == row_multiset(
        [(1, 60, 3), (1, 60, 3), (2, 60, 0), (3, 120, 2), (4, 120, 2), (5, 0, 0)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_tables(tmp_path)).collect() == []

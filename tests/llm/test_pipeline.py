"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from collections import Counter

import corpus_pipeline
from larder.llm.storage import read_table, materialize_rows
from tests.helpers import row_multiset
from tests.llm.corpus import (
    generate_text,
    with_clashing_columns,
    split_words,
    write_tables,
)


def test_each_stage_transforms_rows_and_preserves_schema(
    spark, tmp_path, library_pieces
):
    passage = generate_text(70, "passage")
    texts = {doc_id: generate_text(200 + doc_id, doc_id) for doc_id in range(40)}
    texts |= {
        40: None,
        41: "",
        42: generate_text(200, 42).replace(" ", " | "),
        43: generate_text(200, 43).replace(" ", "$$$ "),
        44: texts[1],
        45: texts[2] + " and some more",
        46: f"{generate_text(90, 46)} {passage}",
        47: f"{passage} {generate_text(90, 47)}",
        48: passage,
    }
    sources = ["a", "b", "b", "b", None]
    rows = [
        (n, text, None, sources[n % 5], len(text or "")) for n, text in texts.items()
    ]
    labels = [(n, int(n != 42)) for n in [*range(40), 42, 48]]
    data_dir = write_tables(tmp_path, documents=[*rows, rows[3]], labels=labels)

    docs_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    results = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_rows(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, encoded = results

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*range(40), 3, *range(44, 49)]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(40), 46, 47, 48]
    expected_texts = {n: texts[n] for n in [*range(40), 46]} | {
        47: generate_text(90, 47)
    }
    assert row_multiset((r.doc_id, r.text, r.n_chars) for r in trimmed) == row_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(split_words(row.text))
    total_words = sum(len(split_words(text)) for text in expected_texts.values())
    assert set(mixed) < set(trimmed) and max(Counter(mixed).values()) == 3
    assert (
        word_counts["a"] > word_counts["b"] > word_counts[None]
        and abs(word_counts.total() - total_words) < 240
    )
    assert row_multiset(
        (row.doc_id, library_pieces.decode(row.ids)) for row in encoded
    ) == row_multiset((row.doc_id, row.text) for row in mixed)


def test_returns_no_rows_when_all_documents_are_rejected(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, "too short", "en", "a", 9), (None,) * 5]
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns[:2] == ["doc_id", "n_tokens"] and result_df.collect() == []

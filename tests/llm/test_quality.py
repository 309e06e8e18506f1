"""Tests for rule statistics against plain Python and the isolation forest on held-out labels."""

from collections import Counter

import numpy as np

from larder.llm.isolation_forest import IsolationForest
from larder.llm.quality import QualityModel, fit_quality_model, score_quality
from larder.llm.queries import quality_verdicts
from larder.llm.storage import read_table
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import (
    SCHEMAS,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
    write_tables,
)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 100 * repeated_word_count > 50 * len(words),
    )


def test_unlabeled_edge_cases_fall_back_to_base_rules(spark, tmp_path):
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    boundary_texts = [
        generate_text(49, 0),
        generate_text(50, 0),
        half_repeated,
        f"{half_repeated} x x x x",
    ]
    rows = [*edge_case_rows(), *enumerate(boundary_texts, 100)]
    data_dir = write_tables(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert row_multiset(quality_verdicts(spark, data_dir)) == row_multiset(
        (*row, not row[-1], 0) for row in expected
    )


def test_forest_classifies_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.01", n) for n in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = (
        score_quality(docs_df, model)
        .filter("NOT base_failed")
        .select("document.doc_id", "kept")
    )
    confusion_matrix = row_multiset(
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] == 0 < confusion_matrix[0, False]


def test_scoring_stored_statistics_matches_scoring_raw_text(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels_df))
    result_df = quality_verdicts(spark, data_dir)
    assert row_multiset(result_df) == row_multiset(
        scored_df.select("document.doc_id", *result_df.columns[1:])
    )


def test_calibration_with_edge_case_labels_is_independent_of_partitioning():
    good_rows = [(doc_id, generate_text(80 + doc_id, doc_id)) for doc_id in range(60)]
    bad_rows = [(100 + i, generate_text(90, i).replace(" ", "### ")) for i in range(4)]
    label_rows = [(100, 0), (100, 1), (101, None), (None, 0), (0, 1), (999, 0)]
    label_rows += [(doc_id, 1) for doc_id, _ in good_rows]
    docs_df = documents(good_rows + bad_rows)
    labels_df = make_df(SCHEMAS["labels"], label_rows)
    model = fit_quality_model(docs_df, labels_df, sample_rows=40)
    repartitioned_model = fit_quality_model(
        docs_df.repartition(3), labels_df, sample_rows=40
    )
    assert model.max_anomaly == repartitioned_model.max_anomaly
    assert np.array_equal(model.forest.split, repartitioned_model.forest.split)
    accepted_df = score_quality(docs_df, model).filter("kept").select("document.*")
    assert row_multiset(accepted_df) == row_multiset(docs_df.filter("doc_id < 100"))


def test_positive_only_labels_keep_all_good_documents_and_single_label_skips_forest():
    docs_df = documents((doc_id, generate_text(100, doc_id)) for doc_id in range(20))
    labels_df = make_df(SCHEMAS["labels"], [(doc_id, 1) for doc_id in range(20)])
    assert (
        score_quality(docs_df, fit_quality_model(docs_df, labels_df))
        .filter("kept")
        .count()
        == 20
    )
    assert fit_quality_model(docs_df, labels_df.filter("doc_id = 0")) == QualityModel()


def test_anomaly_score_increases_with_deviation_from_constant_feature():
    features = np.c_[np.random.default_rng(0).normal(size=300), np.zeros(300)]
    forest = IsolationForest.grow(features, np.array([0.1, 0.1]), 64, 128, seed=0)
    baseline, within_tolerance, outlier, extreme_outlier = forest.anomaly(
        np.array([[0, 0], [0, 0.05], [0, 0.2], [0, 5]])
    )
    assert baseline == within_tolerance < 0.5 < outlier < extreme_outlier < 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert quality_verdicts(spark, write_tables(tmp_path)).collect() == []

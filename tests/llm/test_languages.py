"""Tests for language identification on held-out documents and synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from larder.llm.languages import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from larder.llm.queries import language_predictions
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows, write_tables

ALPHABETS = ["abcd", "defg", "ghij", "klmn", "αβγδ", "абвг", "漢字仮名"]


def random_text(alphabet: str, seed: int, length: int = 300) -> str:
    return "".join(random.Random(seed).choices(alphabet + " ", k=length))


def fit_model(rows: list[tuple], **options) -> LanguageModel:
    return fit_language_model(
        make_df("text string, lang string", rows).coalesce(2), **options
    )


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    rows = language_predictions(spark, str(data_dir)).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(20)]
    rows = [
        (n, "abc", "secret" if is_held_out else "known", None, None)
        for n, is_held_out in enumerate(held_out)
    ]
    predictions_df = language_predictions(spark, write_tables(tmp_path, documents=rows))
    assert any(held_out) and row_multiset(
        predictions_df.select("lang_pred", "score")
    ) == {("known", 1.0): 20}


def test_classifies_seven_languages_and_flags_mixed_text_as_ambiguous():
    examples = [
        (random_text(alphabet, seed), alphabet)
        for alphabet in ALPHABETS
        for seed in range(9)
    ]
    model = fit_model([*examples, (None, "none"), ("123", "digits"), ("abcd", None)])
    assert model.languages == tuple(sorted(ALPHABETS))
    texts = [random_text(alphabet, 99).upper() for alphabet in ALPHABETS]
    mixed_text = random_text("abcd", 98) + random_text("klmn", 98)
    predictions_df = identify_languages(
        documents(enumerate([*texts, mixed_text])), model
    )
    *monolingual_rows, mixed_row = sorted(predictions_df.collect())
    assert [(row.lang_pred, row.ambiguous) for row in monolingual_rows] == [
        (name, False) for name in ALPHABETS
    ]
    assert mixed_row.ambiguous and mixed_row.lang_pred in ("abcd", "klmn")
    assert mixed_row.score < 0.75 < min(row.score for row in monolingual_rows)


@pytest.mark.parametrize("names", [[], ["b", "a"]], ids=["nothing learned", "tie"])
def test_text_without_letters_is_undetermined_and_ties_break_alphabetically(names):
    def expected_prediction(text: str | None) -> tuple:
        return (
            ("a", 0.5, True)
            if names and any(map(str.isalpha, text or ""))
            else ("und", 0, True)
        )

    predictions_df = identify_languages(
        documents(edge_case_rows()), fit_model([("same", n) for n in names])
    )
    assert row_multiset(predictions_df) == row_multiset(
        (doc_id, *expected_prediction(text)) for doc_id, text in edge_case_rows()
    )


@pytest.mark.parametrize(("languages", "errors"), [(4, 1), (5, 3), (12, 6), (100, 8)])
def test_codewords_correct_bit_errors(languages, errors):
    codewords = make_codewords(languages)
    margins = codewords * np.where(np.arange(codewords.shape[1]) < errors, -3.0, 3.0)
    model = LanguageModel((), codewords, np.empty(0), np.ones(codewords.shape))
    assert model.distances(margins).argmin(axis=1).tolist() == list(range(languages))


def test_raises_when_max_languages_is_exceeded():
    with pytest.raises(ValueError, match="more than 2"):
        fit_model([("abc", name) for name in "xyz"], max_languages=2)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert language_predictions(spark, write_tables(tmp_path)).collect() == []

"""Tests for token counts against the tokenizer library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.byte_bpe import BYTE_ALPHABET, ByteBpe
from larder.llm.pre_tokens import PreTokenizer
from larder.llm.queries import token_counts
from larder.llm.token_counts import count_tokens, find_whole_tokens
from tests.helpers import row_multiset
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows, write_tables

PRE_TOKENIZER = PreTokenizer()
CHARACTERS = st.sampled_from("''   \n\t\xa0\x1c\x85strevmldS1²!é") | st.characters(
    codec="utf-8"
)


@settings(max_examples=1500)
@given(
    st.lists(
        st.text(CHARACTERS, max_size=12) | st.text("' \nsrel!", max_size=12), max_size=4
    )
)
def test_pre_tokens_match_library(texts):
    pre_tokens, offsets = PRE_TOKENIZER.split(pa.array(texts, pa.string()))
    token_strings = [
        token.decode("latin-1").translate(BYTE_ALPHABET)
        for token in pre_tokens.to_pylist()
    ]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        assert token_strings[start:end] == [token for token, _ in expected]


def test_edge_case_counts_match_library(bpe, library_bpe):
    counts_df = count_tokens(documents(edge_case_rows()), bpe).drop("n_whole_tokens")
    assert row_multiset(counts_df) == row_multiset(
        (doc_id, len((text or "").encode()), len(library_bpe.encode(text or "")))
        for doc_id, text in edge_case_rows()
    )


def test_counts_sample_tokens_and_flags_documents_over_limit(
    spark, data_root, library_bpe
):
    data_dir = data_root / "sf0.01"
    sample_rows = read_sample_rows(data_dir, "documents")
    expected_counts = {
        row["doc_id"]: len(library_bpe.encode(row["text"])) for row in sample_rows
    }
    rows = token_counts(spark, str(data_dir)).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == expected_counts
    assert all(row.over_limit == (row.n_tokens > 1024) for row in rows)
    assert 0 < sum(row.n_whole_tokens for row in rows) < sum(expected_counts.values())


def test_vocab_entry_unreachable_by_merges_is_not_a_whole_token(bpe, tmp_path):
    definition = json.loads(bpe.definition) | {"added_tokens": []}
    vocab = ["a", "b", "c", "bc", "ab", "abc"]
    definition["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab)},
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    (tmp_path / "small.json").write_text(json.dumps(definition))
    small_bpe = ByteBpe.from_file(tmp_path / "small.json")
    assert sorted(find_whole_tokens(small_bpe).to_pylist()) == [
        b"a",
        b"ab",
        b"b",
        b"bc",
        b"c",
    ]
    counts_df = count_tokens(documents([(1, "abc"), (2, "ab")]), small_bpe)
    assert row_multiset(counts_df) == row_multiset([(1, 3, 2, 0), (2, 2, 1, 1)])


def test_rejects_tokenizer_that_modifies_text(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_dir / "word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert token_counts(spark, write_tables(tmp_path)).collect() == []

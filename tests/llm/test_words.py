"""Tests for word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.batches import slice_by_bytes
from larder.llm.words import WordSpans, span_hashes, window_starts
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = st.sampled_from(["a", "b", "é", "\x00", "abcdefgh", " ", "\n", "\x1f"])
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=6
)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, width):
    spans = WordSpans.of(pa.array(["skipped", *texts])[1:])
    hashes = span_hashes(spans.hashes(), window_starts(spans.bounds, width), width)
    word_lists = [split_words(text) for text in texts]
    ngrams = [
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(len(words) - width + 1)
    ]
    assert np.diff(spans.bounds).tolist() == list(map(len, word_lists))
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slices_respect_byte_limit_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "a longer text", "e", ""])
    assert list(slice_by_bytes(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]

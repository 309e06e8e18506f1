"""Text statistics used by the quality rules, computed over each full text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from larder.llm.batches import (
    offsets_to_segment_ids,
    apply_arrow_batched,
    segment_sums,
    to_struct_array,
)
from larder.llm.words import WordSpans, coverage_mask, span_hashes, window_starts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_plain_words",
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SYMBOL = _build_byte_mask(SYMBOLS)
_IS_PUNCTUATION = _build_byte_mask(string.punctuation)
_IS_PLAIN_WORD_END = ~_IS_PUNCTUATION | _build_byte_mask(".,;:!?'\")")


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for each text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    repeated word trigrams, including the first occurrence. ``n_punctuation`` counts ASCII
    punctuation. ``n_plain_words`` counts words that end in a non-punctuation character or in
    ordinary sentence punctuation.
    """
    words = WordSpans.of(texts)
    data, byte_offsets = words.data, words.byte_bounds
    continuation_bytes = segment_sums(data & 0xC0 == 0x80, byte_offsets)
    line_counts = np.array(
        [_line_counts(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": segment_sums(_IS_SYMBOL.take(data), byte_offsets),
        "n_dup_lines": line_counts[:, 0] - line_counts[:, 1],
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.bounds),
        "n_lines": line_counts[:, 0],
        "n_punctuation": segment_sums(_IS_PUNCTUATION.take(data), byte_offsets),
        "n_plain_words": segment_sums(
            _IS_PLAIN_WORD_END.take(data[words.ends - 1]), words.bounds
        ),
    }


def text_statistics(text: Column) -> Column:
    """Return the ``COUNTS`` of a non-null text column as a struct."""
    return apply_arrow_batched(
        lambda texts: to_struct_array(**count_statistics(texts)), COUNTS_SCHEMA, text
    )


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _repeated_window_mask(words: WordSpans) -> np.ndarray:
    starts = window_starts(words.bounds, REPEAT_WINDOW)
    text_ids = offsets_to_segment_ids(words.bounds)[starts].astype(np.uint64)
    window_hashes = span_hashes(words.hashes(), starts, REPEAT_WINDOW) + text_ids
    order = np.argsort(window_hashes)
    duplicate_idx = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    return coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)
    )

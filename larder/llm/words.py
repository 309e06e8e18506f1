"""Tokenize batches of texts into words and compute 64-bit hashes of words and word spans.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from larder.llm.batches import sizes_to_offsets, flatten_bytes, offsets_to_segment_ids

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, byte_bounds = flatten_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def hashes(self) -> np.ndarray:
        return byte_hashes(self.data, self.starts, self.ends)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte range, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_indices = np.flatnonzero(lengths > 8)
    chunk_bounds = sizes_to_offsets((lengths[long_indices] - 1) // 8)
    segment_ids = offsets_to_segment_ids(chunk_bounds)
    byte_offsets = 8 * (np.arange(len(segment_ids)) - chunk_bounds[segment_ids] + 1)
    chunks = uint64_view[starts[long_indices[segment_ids]] + byte_offsets]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(lengths[long_indices[segment_ids]] - byte_offsets, 8)
    ]
    hashes[long_indices] += np.add.reduceat(
        mix64(chunks ^ mix64(byte_offsets)), chunk_bounds[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each word span, at a cost independent of its length."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each sliding window of ``width`` words within a single text."""
    text_ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(len(text_ends)) + width <= text_ends)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    boundaries = np.column_stack([np.sort(starts), np.sort(ends)]).ravel()
    run_lengths = np.diff(
        np.minimum(np.maximum.accumulate(boundaries), size), prepend=0, append=size
    )
    return np.repeat(np.arange(len(run_lengths)) & 1 == 1, run_lengths)

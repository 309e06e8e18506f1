"""Word shingle sets and their circulant MinHash signatures (Li and Li, 2021).

Classic MinHash needs one permutation per signature position. Circulant MinHash needs only two: an
initial permutation of the shingles, and a second that is reused for every position, circularly
shifted by one each time. A shingle's hash values are therefore consecutive entries of a single
lookup table.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.batches import sizes_to_offsets, offsets_to_segment_ids
from larder.llm.words import WordSpans, mix64, span_hashes

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = WordSpans.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_lengths = np.minimum(word_counts, width)
    offsets = sizes_to_offsets(
        np.where(word_counts > 0, word_counts - shingle_lengths + 1, 0)
    )
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.arange(len(text_ids)) + (words.bounds - offsets)[text_ids]
    hashes = span_hashes(words.hashes(), starts, shingle_lengths[text_ids])
    return [_distinct(shingles) for shingles in np.split(hashes, offsets[1:-1])]


def set_digests(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each shingle set, used to detect identical sets."""
    return pa.array(
        [hashlib.sha256(shingles).digest()[:16] for shingles in sets], pa.binary()
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def required_band_count(
    similarity: float, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return the number of LSH bands needed to meet ``false_negative_rate`` at ``similarity``."""
    if similarity == 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**rows_per_band))
    )


@dataclass
class CirculantMinHash:
    bands: int
    rows_per_band: int
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial, shifted = self._permutations
        indices = initial[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        minima = np.full(shifted.shape[1], len(initial), np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifted[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                minima,
            )
        return minima

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per (set, band), hashed from the band's index and values."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        indexed = signatures + (
            np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
        )
        return (
            mix64(indexed).reshape(len(sets), self.bands, -1).sum(axis=2).view(np.int64)
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and a view of the second indexed by (position, shift)."""
        rng = np.random.RandomState(self.seed)
        initial, ranks = (
            rng.permutation(1 << _UNIVERSE_BITS).astype(np.uint32) for _ in "12"
        )
        size = self.bands * self.rows_per_band
        return initial, sliding_window_view(
            np.concatenate([ranks, ranks[: size - 1]]), size
        )

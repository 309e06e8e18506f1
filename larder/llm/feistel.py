"""A keyed permutation of ``0 .. size - 1`` that can be computed independently for any index."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from larder.llm.words import mix64

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over a domain rounded up to a power of four. Cycle walking reapplies it
    to out-of-range values until they are in range, taking fewer than four passes on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        indices = np.asarray(indices).astype(np.uint64)
        if (indices >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = (max(self.size - 1, 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> half_bits
            right = indices[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            indices[pending] = right << half_bits | left
            pending = pending[indices[pending] >= self.size]
        return indices.astype(np.int64)

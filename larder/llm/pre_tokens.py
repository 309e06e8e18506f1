"""Vectorized pre-tokenization for byte-level BPE.

A pre-token is an English contraction suffix, whitespace, or a run of letters, numbers or symbols
with one optional leading space. BPE merges never cross pre-token boundaries.
"""

import sys

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.batches import to_binary_array, flatten_bytes

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Splits batches of texts into pre-tokens.

    Character classes are probed from the tokenizer library and cached, because its Unicode version
    may differ from Python's.
    """

    def __init__(self) -> None:
        self._library = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a binary array, and each text's offsets into that array."""
        data, text_offsets = flatten_bytes(texts)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        classes = self._kinds_of(code_points)
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True

        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes == _SPACE) & is_boundary[1:] & ~is_text_boundary[1:]
        )
        is_boundary[last_spaces] = True
        is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            ends = apostrophes + 1
            for letter in suffix:
                ends = ends[~is_text_boundary[ends]]
                ends = ends[code_points[ends] == ord(letter)] + 1
            is_boundary[ends - len(suffix)] = False
            is_boundary[ends] = True

        token_offsets = char_offsets[is_boundary]
        return to_binary_array(data, token_offsets), np.searchsorted(
            token_offsets, text_offsets
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._kinds[code_points]
        cache_misses = np.flatnonzero(classes == _UNSEEN)
        for code_point in np.unique(code_points[cache_misses]).tolist():
            self._kinds[code_point] = self._ask(chr(code_point))
        classes[cache_misses] = self._kinds[code_points[cache_misses]]
        return classes

    def _ask(self, character: str) -> int:
        for char_class, example in _CHAR_CLASS_EXAMPLES.items():
            if len(self._library.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _SPACE

"""Batched byte-level BPE encoding, loaded from a ``tokenizers`` JSON file or a rank file."""

import base64
import json
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from larder.llm.batches import flatten_bytes, to_list_array
from larder.llm.pre_tokens import PreTokenizer

_MERGE_CACHE_SIZE = 1 << 18


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    unused_code_points = iter(range(0x100, 0x200))
    latin1 = map(chr, range(0x100))
    return "".join(
        c if c.isprintable() and c != " " else chr(next(unused_code_points))
        for c in latin1
    )


BYTE_ALPHABET = _build_byte_alphabet()


class Bpe(ABC):
    """Base class for BPE tokenizers. All token IDs are less than ``size``."""

    size: int

    def merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token IDs of each pre-token, merging each distinct pre-token only once."""
        dict_array = pre_tokens.dictionary_encode()
        return self._merge_each(dict_array.dictionary).take(dict_array.indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, treating special token strings as plain text."""
        pre_tokens, offsets = self.pre_tokenizer.split(texts)
        merged = self.merge(pre_tokens)
        return to_list_array(merged.values, merged.offsets.to_numpy()[offsets])

    @cached_property
    def pre_tokenizer(self) -> PreTokenizer:
        return PreTokenizer()

    @abstractmethod
    def _merge_each(self, pre_tokens: pa.Array) -> pa.Array: ...

    def __reduce__(self) -> tuple:
        """Pickle only the tokenizer definition; tasks rebuild their own caches."""
        return type(self), astuple(self)


@dataclass
class ByteBpe(Bpe):
    """A tokenizer in the ``tokenizers`` JSON format, which lists merges and special tokens."""

    definition: str
    added_tokens: dict[str, int]
    size: int

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        _require_plain_byte_level(config)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(
            definition,
            added_tokens,
            1 + max((config["model"]["vocab"] | added_tokens).values()),
        )

    def _merge_each(self, pre_tokens: pa.Array) -> pa.Array:
        merged = pa.array(map(self._merge_one, pre_tokens.to_pylist()), pa.binary())
        data, byte_offsets = flatten_bytes(merged)
        return to_list_array(data.view(np.int32), byte_offsets // 4)

    @cached_property
    def _merge_one(self) -> Callable[[bytes], bytes]:
        tokenize = Tokenizer.from_str(self.definition).model.tokenize

        @lru_cache(_MERGE_CACHE_SIZE)
        def merge_one(pre_token: bytes) -> bytes:
            tokens = tokenize(pre_token.decode("latin-1").translate(BYTE_ALPHABET))
            return array("i", [token.id for token in tokens]).tobytes()

        return merge_one


@dataclass
class RankedBpe(Bpe):
    """The fastest BPE implementation, using a rank file with one base64 token and ID per line."""

    lines: bytes
    size: int

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        lines = Path(path).read_bytes()
        return cls(lines, 1 + max(map(int, lines.split()[1::2])))

    def _merge_each(self, pre_tokens: pa.Array) -> pa.Array:
        merge = self._encoding.encode_ordinary
        token_ids = array("i")
        offsets = [0]
        for pre_token in pre_tokens.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        ):
            token_ids.fromlist(merge(pre_token))
            offsets.append(len(token_ids))
        return to_list_array(np.asarray(token_ids), np.array(offsets))

    @cached_property
    def _encoding(self) -> Encoding:
        fields = self.lines.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["model"].get("dropout")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in context_options
        )
    ):
        raise ValueError(
            "this is not a byte-level BPE that splits the text as it stands"
        )

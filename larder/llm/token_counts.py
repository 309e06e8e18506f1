"""Count byte-level BPE tokens without materializing them.

Most pre-tokens in ordinary text are vocabulary entries. An entry does not always encode to one
token, because the merges may never produce it, so each entry is verified once. Pre-tokens that
match a verified entry count as one token, and only the rest go through BPE merging.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.batches import (
    expand_struct,
    apply_arrow_batched,
    segment_sums,
    to_struct_array,
    text_or_empty,
    sanitize_utf8,
)
from larder.llm.byte_bpe import BYTE_ALPHABET, ByteBpe


def find_whole_tokens(bpe: ByteBpe) -> pa.Array:
    """Return the bytes of each vocabulary entry that encodes to a single token on its own."""
    tokenizer = Tokenizer.from_str(bpe.definition)
    tokenize = tokenizer.model.tokenize
    char_to_byte = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}
    whole_tokens = [
        bytes(map(char_to_byte.get, entry))
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if char_to_byte.keys() >= set(entry) and len(tokenize(entry)) == 1
    ]
    return pa.array(whole_tokens, pa.large_binary())


def count_tokens(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Count the bytes and tokens in each document, without a shuffle.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (tokens that needed no
    merging). A special token in the text counts as one token, and none are added. Null and empty
    texts have zero tokens; long texts are not truncated. Every input row yields one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    whole_tokens = find_whole_tokens(bpe)

    def count_batch(texts: pa.Array) -> pa.Array:
        parts, part_offsets = _split_on_special_tokens(texts, list(bpe.added_tokens))
        pre_tokens, offsets = bpe.pre_tokenizer.split(parts)
        is_whole = np.asarray(pc.is_in(pre_tokens, whole_tokens))
        lengths = np.ones(len(is_whole), np.int64)
        lengths[~is_whole] = bpe.merge(pre_tokens.filter(~is_whole)).value_lengths()
        return to_struct_array(
            n_tokens=segment_sums(lengths, offsets[part_offsets])
            + np.diff(part_offsets)
            - 1,
            n_whole_tokens=segment_sums(is_whole, offsets[part_offsets]),
        )

    counts = apply_arrow_batched(
        count_batch, "n_tokens long, n_whole_tokens long", sanitize_utf8()
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return documents.select("doc_id", n_bytes, expand_struct(counts))


def _split_on_special_tokens(
    texts: pa.Array, tokens: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on special tokens, returning the flattened parts and each text's offsets."""
    if not tokens:
        return texts, np.arange(len(texts) + 1)
    longest_first = sorted(tokens, key=len, reverse=True)
    parts = pc.split_pattern_regex(texts, "|".join(map(re.escape, longest_first)))
    return parts.flatten(), parts.offsets.to_numpy()

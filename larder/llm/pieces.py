"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

If no piece in the model crosses a word boundary marker, a text's token ids are the concatenated ids
of its marker-delimited words, or chunks. Each distinct chunk in the corpus is thus tokenized once:

1. Each block of texts is dictionary-encoded as its distinct chunks plus an index per position.
2. The chunks are hash-partitioned into shards. Each shard tokenizes its distinct chunks and returns
   the token ids to each block in request order.
3. Each block is cogrouped with its encoded chunks and looks up the token ids for every position.

The texts are never shuffled, and even the most frequent word is shuffled only once per block.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from larder.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    slice_by_bytes,
    sanitize_utf8,
)
from larder.llm.storage import shuffle_partitions, materialize_bucketed
from larder.llm.words import byte_hashes

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
BLOCK_BYTES = 16 << 20
_SHARDS_PER_PARTITION = 4
_ENCODE_BATCH_BYTES = 4 << 20

# Appending this protobuf message to a model clears its character map and disables the dummy prefix
# and whitespace trimming, so already normalised text is tokenized as is.
_NO_NORMALIZATION_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Each block has one layout row (null shard), plus one row for each shard its chunks hash to.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "values": pa.binary(),
    }
)


@dataclass
class PieceModel:
    """A SentencePiece model whose pieces never cross word boundaries."""

    serialized: bytes
    cuts_at_line_breaks: bool

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        serialized = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=serialized)
        pieces = model.id_to_piece(list(range(len(model))))
        if WORD_BOUNDARY_MARKER not in pieces or any(
            map(
                re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}").search,
                pieces,
            )
        ):
            raise ValueError(
                f"the pieces of {path} can reach from one word into the next"
            )
        return cls(serialized, "<0x0A>" in pieces and "\n" not in "".join(pieces))

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning all chunks and the chunk count per text."""
        normalized = pa.array(
            map(self._processor.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = flatten_bytes(normalized)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_marker = np.zeros(len(data) + 1, bool)
        is_marker[:-3] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = is_marker.copy()
        is_boundary[3:] &= ~is_marker[:-3]
        is_boundary[:-1] |= (data == ord("\n")) & self.cuts_at_line_breaks
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        return to_binary_array(data, splits).cast(pa.binary()), np.diff(
            np.searchsorted(splits, offsets)
        )

    def segment(self, chunks: pa.Array) -> Iterator[pa.Array]:
        """Tokenize the chunks, yielding batches with one list of token ids per chunk."""
        for row_slice in slice_by_bytes(chunks):
            words = chunks[row_slice].cast(pa.large_string()).to_pylist()
            yield pa.array(
                self._segmenter.encode(words, num_threads=1), pa.list_(pa.int32())
            )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        texts = (
            (
                self._processor.decode(ids.values.to_numpy().tolist())
                if ids.is_valid
                else None
            )
            for ids in id_lists
        )
        return pa.array(texts, pa.string(), size=len(id_lists))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.serialized + _NO_NORMALIZATION_SPEC
        )


def encode(
    documents: DataFrame,
    model: PieceModel,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each text in full, returning ``doc_id`` and ``ids`` without BOS or EOS tokens.

    If ``decode`` is set, the same task also decodes the ids into a ``decoded`` column.

    Null and empty texts produce no ids. Texts longer than ``block_bytes`` are not split across
    blocks. Returns one row per input row, including duplicates and rows with a null id. Other
    columns are ignored.
    """
    n_shards = _SHARDS_PER_PARTITION * shuffle_partitions(documents)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _gather_blocks(batches, model, block_bytes)
        for block_id, parts in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield _build_block_batch(block_id, parts, n_shards)
            parts.clear()
            _release_unused_memory()

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_shard_chunks(batches, model)
        _release_unused_memory()

    def assemble_block(layout: pa.Table, encoded_chunks: pa.Table) -> pa.Table:
        result = _assemble_document_ids(layout, encoded_chunks)
        result = (
            result.append_column("decoded", model.decode(result["ids"]))
            if decode
            else result
        )
        _release_unused_memory()
        return result

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    )
    blocks = materialize_bucketed(
        texts.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA)), "block"
    )
    shard_chunks = blocks.where("shard IS NOT NULL").drop("doc_ids")
    encoded = shard_chunks.groupBy("shard").applyInArrow(
        encode_shard, shard_chunks.schema
    )
    layouts = blocks.where("shard IS NULL").groupBy("block")
    return layouts.cogroup(encoded.groupBy("block")).applyInArrow(
        assemble_block,
        "doc_id long, ids array<int>" + (", decoded string" if decode else ""),
    )


def decoded(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. Empty lists give an empty string, and null lists give null."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return F.arrow_udf(decode, "string")(ids)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, which reused Spark workers would otherwise hold across jobs."""
    pa.default_memory_pool().release_unused()


def _gather_blocks(
    batches: Iterable[pa.RecordBatch], model: PieceModel, block_bytes: int
) -> Iterator[list[tuple[list, pa.Array, np.ndarray]]]:
    """Group documents into blocks, each a list of (document ids, chunks, chunk counts) tuples."""
    parts, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            texts = batch["text"][row_slice]
            parts.append((batch["doc_id"][row_slice].to_pylist(), *model.chunks(texts)))
            buffered_bytes += texts.nbytes
            if buffered_bytes >= block_bytes:
                yield parts
                parts.clear()
                buffered_bytes = 0
    if parts:
        yield parts


def _build_block_batch(
    block_id: int, parts: list[tuple], n_shards: int
) -> pa.RecordBatch:
    doc_ids, chunks, counts = zip(*parts, strict=True)
    dict_array = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    data, offsets = flatten_bytes(dict_array.dictionary)
    shard_ids = byte_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(n_shards)
    shard_order = np.argsort(shard_ids, kind="stable")
    inverse_order = np.argsort(shard_order).astype(np.int32)
    rows = [
        {"doc_ids": [doc_id for part in doc_ids for doc_id in part]}
        | _compress_segments(
            inverse_order[dict_array.indices.to_numpy()],
            sizes_to_offsets(np.concatenate(counts)),
        )
    ]
    shards, starts = np.unique(shard_ids[shard_order], return_index=True)
    for shard, (start, end) in zip(
        shards.tolist(), pairwise([*starts, None]), strict=True
    ):
        shard_chunks = dict_array.dictionary.take(shard_order[start:end])
        rows.append({"shard": shard} | _compress_segments(*flatten_bytes(shard_chunks)))
    return pa.RecordBatch.from_pylist(
        [row | {"block": block_id} for row in rows], _BLOCK_SCHEMA
    )


def _encode_shard_chunks(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Replace a shard's chunks with token ids, retaining only the lookup table between batches."""
    cached = pa.array([], pa.large_binary())
    lookup = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        for row_slice in slice_by_bytes(batch["values"], _ENCODE_BATCH_BYTES):
            rows = batch[row_slice].to_pylist()
            chunks = [
                cached,
                *[
                    to_binary_array(*_decompress_segments(row, np.uint8))
                    for row in rows
                ],
            ]
            dict_array = pa.concat_arrays(chunks).dictionary_encode()
            lookup = pa.concat_arrays(
                [lookup, *model.segment(dict_array.dictionary[len(cached) :])]
            )
            cached = dict_array.dictionary
            for row, (start, end) in zip(
                rows, pairwise(accumulate(map(len, chunks))), strict=True
            ):
                ids = lookup.take(dict_array.indices[start:end])
                row |= _compress_segments(
                    ids.flatten().to_numpy(), ids.offsets.to_numpy()
                )
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _assemble_document_ids(layouts: pa.Table, encoded: pa.Table) -> pa.Table:
    (layout,) = layouts.to_pylist()
    indices, offsets = _decompress_segments(layout, np.int32)
    lookups = [
        to_list_array(*_decompress_segments(row, np.int32))
        for row in encoded.sort_by("shard").to_pylist()
    ]
    chunk_tokens = (
        pa.chunked_array(lookups, pa.list_(pa.int32())).combine_chunks().take(indices)
    )
    ids = to_list_array(
        chunk_tokens.flatten(), chunk_tokens.offsets.to_numpy()[offsets]
    )
    return pa.table({"doc_id": pa.array(layout["doc_ids"], pa.int64()), "ids": ids})


def _compress_segments(values: np.ndarray, offsets: np.ndarray) -> dict[str, bytes]:
    """Compress segment lengths and values, byte-shuffling first since most bytes are zero."""

    def compress(array: np.ndarray) -> bytes:
        byte_planes = array.view(np.uint8).reshape(-1, array.itemsize).T
        return zstandard.compress(byte_planes.tobytes(), level=1)

    return {
        "lengths": compress(np.diff(offsets).astype(np.int32)),
        "values": compress(values),
    }


def _decompress_segments(row: dict, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    def decompress(compressed: bytes, item_type: type) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        return (
            byte_planes.reshape(np.dtype(item_type).itemsize, -1)
            .T.flatten()
            .view(item_type)
        )

    return decompress(row["values"], dtype), sizes_to_offsets(
        decompress(row["lengths"], np.int32)
    )

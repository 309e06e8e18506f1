"""The manifest of a token shard folder, and readers that can resume from any slot.

A shard contains only fixed-length sequences of little-endian unsigned token ids. A slot number
therefore determines the file and offset, and is the only state a trainer needs to checkpoint.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from larder.llm.batches import to_binary_array
from larder.llm.feistel import FeistelPermutation
from larder.sources.files import Location

MANIFEST = "manifest.json"
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Shard manifest. ``tokens`` includes end-of-document tokens but not the final padding."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    end_id: int
    key: str

    @classmethod
    def from_json(cls, text: str | bytes) -> Self:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation from a sequence's index in the corpus to its slot in training order."""
        return FeistelPermutation(self.sequences, self.key)


def shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def stream_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order, for trainers that do not use Spark."""
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{folder}/{MANIFEST}") as manifest:
        layout = ShardLayout.from_json(manifest.read())
    for shard in range(first_slot // layout.sequences_per_shard, layout.shards):
        for _, sequences in _read_shard(uri, layout, shard, first_slot):
            yield from sequences


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Return one row per ``slot`` with its ``shard``, ``byte_offset``, corpus ``sequence_id``,
    ``n_tokens`` (excluding padding) and ``tokens`` as raw bytes."""
    location = Location(spark, folder)
    uri = location.arrow_uri()
    layout = ShardLayout.from_json((location / MANIFEST).read_text())
    seq_len = layout.sequence_length

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, sequences in _read_shard(uri, layout, shard, first_slot):
                sequence_ids = layout.order.backward(slots)
                columns = {
                    "slot": slots,
                    "shard": slots // layout.sequences_per_shard,
                    "byte_offset": slots % layout.sequences_per_shard * layout.stride,
                    "sequence_id": sequence_ids,
                    "n_tokens": np.minimum(
                        layout.tokens - sequence_ids * seq_len, seq_len
                    ),
                    "tokens": to_binary_array(
                        sequences.ravel(), np.arange(len(slots) + 1) * seq_len
                    ),
                }
                yield pa.record_batch(
                    columns | {"tokens": columns["tokens"].cast(pa.binary())}
                )

    shards = spark.range(first_slot // layout.sequences_per_shard, layout.shards)
    return shards.mapInArrow(
        read_partition,
        "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, tokens binary",
    )


def _read_shard(
    uri: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    fs, folder = FileSystem.from_uri(uri)
    start = shard * layout.sequences_per_shard
    end = min(start + layout.sequences_per_shard, layout.sequences)
    batch_size = max(1, _READ_BYTES // layout.stride)
    with fs.open_input_file(f"{folder}/{shard_name(shard)}") as file:
        if file.size() != (end - start) * layout.stride:
            raise OSError(
                f"{shard_name(shard)} does not have the size that its manifest implies"
            )
        for slot in range(max(start, first_slot), end, batch_size):
            slots = np.arange(slot, min(slot + batch_size, end))
            content = file.read_at(
                len(slots) * layout.stride, (slot - start) * layout.stride
            )
            yield slots, np.frombuffer(content, f"<u{layout.token_bytes}").reshape(
                len(slots), -1
            )

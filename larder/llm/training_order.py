"""Write a corpus as token shards that are already in training order.

The documents' token ids are concatenated and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot without a lookup table or global sort, and each shard
holds a contiguous range of slots.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    expand_struct,
    flatten_bytes,
    slice_by_bytes,
    sanitize_utf8,
)
from larder.llm.byte_bpe import Bpe
from larder.llm.shard_files import MANIFEST, ShardLayout, shard_name
from larder.llm.storage import materialize_rows
from larder.sources.files import Location

# Maximum tokens per row, kept small because Spark reads thousands of rows at a time.
_RUN_TOKENS = 1024
# Larger encoding batches reduce how often the same word goes through BPE merging.
_ENCODE_BATCH_BYTES = 1 << 20


def write_training_shards(
    documents: DataFrame,
    bpe: Bpe,
    folder: str,
    key: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 3,
) -> ShardLayout:
    """Write the shards, followed by their manifest, to a new or empty folder.

    Documents are ordered by id, then by text hash. Each is terminated by ``end_id``, which also
    pads the last sequence. The output therefore depends only on the input rows and ``key``.
    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Rows
    are not deduplicated, null ids sort first, and other columns are ignored. Empty input produces
    only a manifest.

    The shards are written in ``waves`` passes, so each shuffle holds only a fraction of the tokens.
    """
    location = Location(documents.sparkSession, folder)
    if location.child_names():
        raise FileExistsError(f"{location} is not empty")
    location.make_folder()
    token_bytes = 2 if max(bpe.size, end_id + 1) <= 1 << 16 else 4
    runs, n_tokens = _build_token_runs(documents, bpe, end_id, token_bytes)
    layout = ShardLayout(
        n_tokens, sequence_length, sequences_per_shard, token_bytes, end_id, key
    )

    fragments = _split_at_sequence_boundaries(
        runs.unionByName(_build_padding_run(runs.sparkSession, layout)), layout
    )
    for shards in filter(len, np.array_split(np.arange(layout.shards), waves)):
        partition_id = (F.col("shard") - int(shards[0])).cast("int")
        partitioned = fragments.filter(
            partition_id.between(0, len(shards) - 1)
        ).repartitionById(len(shards), partition_id)
        materialize_rows(
            _write_shards(
                partitioned.sortWithinPartitions("slot", "position"),
                location.arrow_uri(),
            )
        )
    (location / MANIFEST).write_text(layout.to_json())
    return layout


def _build_token_runs(
    documents: DataFrame, bpe: Bpe, end_id: int, token_bytes: int
) -> tuple[DataFrame, int]:
    """Return the corpus as runs of ``tokens`` with a global ``position``, and the token count."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        position = 0
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
                ids = bpe.encode(batch["text"][row_slice])
                flat_ids = np.insert(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id
                )
                offsets = np.append(
                    np.arange(0, len(flat_ids), _RUN_TOKENS), len(flat_ids)
                )
                tokens = to_binary_array(
                    flat_ids.astype(f"<u{token_bytes}"), offsets
                ).cast(pa.binary())
                columns = [
                    np.full(len(tokens), partition_id),
                    position + offsets[:-1],
                    np.diff(offsets),
                    tokens,
                ]
                yield pa.record_batch(columns, ["part", "position", "length", "tokens"])
                position += len(flat_ids)

    texts = documents.select("doc_id", sanitize_utf8().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    # Salt with the input partition id to spread heavily duplicated rows across tasks. Unlike a row
    # number, it is stable if a lost partition is recomputed in a different order.
    salted = texts.withColumn("origin", F.spark_partition_id())
    ordered = salted.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    schema = "part long, position long, length long, tokens binary"
    runs = materialize_rows(ordered.select("text").mapInArrow(encode_partition, schema))

    lengths = dict(runs.groupBy("part").sum("length").collect())
    starts = sizes_to_offsets(
        [lengths.get(part, 0) for part in range(max(lengths, default=0) + 1)]
    )
    offset = F.lit(starts)[F.col("part").cast("int")]
    return runs.withColumn("position", offset + F.col("position")).drop("part"), int(
        starts[-1]
    )


def _build_padding_run(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Return the run that pads the last sequence, or no rows if it is already full."""
    pad_length = -layout.tokens % layout.sequence_length
    return spark.range(0, min(pad_length, 1), numPartitions=1).select(
        F.lit(layout.tokens).alias("position"),
        F.lit(pad_length).alias("length"),
        F.lit(layout.end_id.to_bytes(layout.token_bytes, "little") * pad_length).alias(
            "tokens"
        ),
    )


def _split_at_sequence_boundaries(runs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split runs at sequence boundaries and assign each fragment its sequence's slot and shard."""
    seq_len = layout.sequence_length
    width = layout.token_bytes
    permutation = layout.order

    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    seq_range = F.expr(
        f"sequence(position DIV {seq_len}, (position + length - 1) DIV {seq_len})"
    )
    seq_offset = F.col("sequence") * seq_len - F.col("position")
    start = F.greatest(seq_offset, F.lit(0))
    tokens = F.substring(
        "tokens", width * start + 1, width * (seq_offset + seq_len - start)
    )
    slot = F.struct(F.arrow_udf(compute_slots, "long")("sequence").alias("slot"))
    fragments = runs.withColumn("sequence", F.explode(seq_range)).withColumn(
        "tokens", tokens
    )
    with_slots = fragments.select("position", "tokens", expand_struct(slot))
    return with_slots.withColumn(
        "shard", F.expr(f"slot DIV {layout.sequences_per_shard}")
    )


def _write_shards(fragments: DataFrame, uri: str) -> DataFrame:
    """Stream sorted fragments to their shard files and return the ids of the written shards.

    Each shard goes to a temporary file that is renamed once complete. Task retries are idempotent
    because they write the same bytes.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        chunks = (
            (shard, batch["tokens"].filter(pc.equal(batch["shard"], shard)))
            for batch in batches
            for shard in pc.unique(batch["shard"]).to_pylist()
        )
        for shard, shard_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
            temp_path = (
                f"{folder}/_{shard_name(shard)}.{TaskContext.get().taskAttemptId()}"
            )
            with fs.open_output_stream(temp_path) as file:
                for _, tokens in shard_chunks:
                    file.write(flatten_bytes(tokens)[0])
            fs.move(temp_path, f"{folder}/{shard_name(shard)}")
            yield pa.record_batch({"shard": [shard]})

    return fragments.select("shard", "tokens").mapInArrow(write_partition, "shard long")

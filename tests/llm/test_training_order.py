"""Tests that shards contain every token exactly once, ordered solely by the permutation key."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.byte_bpe import RankedBpe
from larder.llm.feistel import FeistelPermutation
from larder.llm.queries import BPE_RANKS_FILE, training_sequences
from larder.llm.shard_files import read_sequences, shard_name, stream_sequences
from larder.llm.training_order import write_training_shards
from tests.helpers import session_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_tables,
)

EOS_TOKEN_ID = 50256


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_covers_all_slots_and_is_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_different_keys_produce_uncorrelated_permutations_of_large_ranges():
    indices = np.arange(5000)
    slots_a, slots_b = (
        FeistelPermutation(10**15, key).forward(indices) for key in "ab"
    )
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05


def test_edge_cases_round_trip_and_reads_resume_from_given_slot(
    spark, tokenizer_dir, library_bpe, tmp_path
):
    bpe = RankedBpe.from_file(tokenizer_dir / BPE_RANKS_FILE)
    shard_dir = tmp_path / "token shards"
    docs_df = documents(edge_case_rows())
    layout = write_training_shards(
        docs_df, bpe, str(shard_dir), "key", EOS_TOKEN_ID, 1500, 40
    )
    library_bpe.encode_special_tokens = True
    texts_df = docs_df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sorted_rows = texts_df.orderBy("doc_id", F.xxhash64("text")).collect()
    expected = [
        token
        for _, text in sorted_rows
        for token in [*library_bpe.encode(text).ids, EOS_TOKEN_ID]
    ]

    sequences = np.array(list(stream_sequences(shard_dir.as_uri())))
    slots = layout.order.forward(np.arange(len(sequences)))
    assert sequences[slots].ravel().tolist() == expected + [EOS_TOKEN_ID] * (
        -len(expected) % 1500
    )
    assert (
        layout.shards > 3
        and (shard_dir / shard_name(0)).stat().st_size == 40 * 1500 * 2
    )
    assert np.array_equal(
        list(stream_sequences(shard_dir.as_uri(), first_slot=55)), sequences[55:]
    )
    resumed_rows = sorted(
        read_sequences(spark, str(shard_dir), first_slot=55).collect()
    )
    assert [row.tokens for row in resumed_rows] == [
        tokens.tobytes() for tokens in sequences[55:]
    ]
    assert all(slots[row.sequence_id] == row.slot for row in resumed_rows)


def test_shards_are_independent_of_partitioning_and_never_overwritten(bpe, tmp_path):
    docs_df = documents(
        [(n % 7, generate_text(n, n % 5)) for n in range(40)] + [(3, "copy")] * 30
    )

    def write_shards(dir_name: str, num_partitions: int) -> dict[str, bytes]:
        with session_settings({"spark.sql.shuffle.partitions": num_partitions}):
            write_training_shards(
                docs_df, bpe, str(tmp_path / dir_name), "key", 70_000, 16, 50, waves=1
            )
        return {
            file.name: file.read_bytes()
            for file in Path(tmp_path, dir_name).glob("*.bin")
        }

    assert write_shards("one", 1) == write_shards("five", 5)
    assert max(map(max, stream_sequences(str(tmp_path / "one")))) == 70_000
    with pytest.raises(FileExistsError):
        write_shards("one", 1)
    (tmp_path / "one" / shard_name(1)).write_bytes(b"cut short on purpose")
    with pytest.raises(OSError, match="size"):
        list(stream_sequences(str(tmp_path / "one")))


def test_sample_fills_every_slot_once(spark, data_root, library_bpe):
    data_dir = data_root / "sf0.001"
    total_tokens = sum(
        len(library_bpe.encode(r["text"])) + 1
        for r in read_sample_rows(data_dir, "documents")
    )
    rows = training_sequences(spark, str(data_dir)).collect()
    assert sum(row.n_tokens for row in rows) == total_tokens
    assert sorted(row.slot for row in rows) == list(range(-(-total_tokens // 2048)))
    assert {row.sequence_id for row in rows} == {row.slot for row in rows}


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert training_sequences(spark, write_tables(tmp_path)).collect() == []

"""Tests for SentencePiece encoding and decoding against the library's output on unchunked text."""

import hashlib

import pytest
from pyspark.sql import functions as F

from larder.llm.pieces import PieceModel, decoded, encode
from larder.llm.queries import SENTENCEPIECE_MODEL_FILE, piece_round_trip
from tests.helpers import row_multiset, executed_plan, make_df, session_settings
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows, write_tables


@pytest.fixture
def model(tokenizer_dir) -> PieceModel:
    return PieceModel.from_file(tokenizer_dir / SENTENCEPIECE_MODEL_FILE)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None), (2, "")]], ids=["odd", "no chunks"]
)
def test_edge_case_token_ids_match_library_across_blocks(model, library_pieces, rows):
    with session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        encoded = encode(documents(rows), model, block_bytes=1).collect()
    assert row_multiset(
        (doc_id, tuple(ids)) for doc_id, ids in encoded
    ) == row_multiset(
        (doc_id, tuple(library_pieces.encode(text or ""))) for doc_id, text in rows
    )


def test_sample_digests_match_library(spark, data_root, library_pieces):
    def expected_row(row: dict) -> tuple:
        ids = library_pieces.encode(row["text"])
        texts = (",".join(map(str, ids)), library_pieces.decode(ids))
        return (
            row["doc_id"],
            len(ids),
            *[hashlib.sha256(t.encode()).hexdigest() for t in texts],
        )

    data_dir = data_root / "sf0.01"
    rows = read_sample_rows(data_dir, "documents")
    assert row_multiset(piece_round_trip(spark, str(data_dir))) == row_multiset(
        map(expected_row, rows)
    )


def test_shuffles_only_chunks_and_ids_and_leaves_no_catalog_tables(spark, model):
    plan = executed_plan(
        encode(documents([(1, "a b"), (2, "b c")]), model, decode=True)
    )
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_decodes_arbitrary_token_ids(model, library_pieces):
    id_lists = [None, [], [1, 0, 2], [200, 264]]
    decoded_df = make_df("ids array<int>", zip(id_lists)).select(
        decoded(F.col("ids"), model)
    )
    assert row_multiset(decoded_df) == row_multiset(
        zip([None, *map(library_pieces.decode, id_lists[1:])])
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(model, tmp_path):
    invalid_model = model.serialized.replace("▁which".encode(), "whi▁ch".encode(), 1)
    (tmp_path / "crossing.model").write_bytes(invalid_model)
    with pytest.raises(ValueError, match="into the next"):
        PieceModel.from_file(tmp_path / "crossing.model")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert piece_round_trip(spark, write_tables(tmp_path)).collect() == []

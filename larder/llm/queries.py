"""Queries that run each operator with its production settings on a full table in a data folder.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import pieces
from larder.llm.batches import expand_struct, text_or_empty
from larder.llm.byte_bpe import ByteBpe, RankedBpe
from larder.llm.languages import fit_language_model, identify_languages
from larder.llm.mixing import MixConfig, mix_sources
from larder.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from larder.llm.quality import (
    fit_from_statistics,
    score_statistics,
    compute_rule_statistics,
)
from larder.llm.shard_files import read_sequences
from larder.llm.storage import read_table, materialize_rows
from larder.llm.text_statistics import text_statistics
from larder.llm.token_counts import count_tokens
from larder.llm.training_order import write_training_shards
from larder.llm.vector_search import quantize, top_inner_products
from larder.session import create_scratch_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return tokenize_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over the context limit."""
    bpe = ByteBpe.from_file(_resolve_tokenizer_path(tokenizer_dir, BPE_TOKENIZER_FILE))
    counts = count_tokens(read_table(spark, data_dir, "documents"), bpe)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and forest."""
    statistics = materialize_rows(
        compute_rule_statistics(read_table(spark, data_dir, "documents"))
    )
    model = fit_from_statistics(statistics, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_statistics(statistics, model)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled token shards and return one row per written sequence."""
    bpe = RankedBpe.from_file(_resolve_tokenizer_path(tokenizer_dir, BPE_RANKS_FILE))
    documents = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark)
    write_training_shards(documents, bpe, folder, key="epoch 1", end_id=bpe.size)
    sequences = read_sequences(spark, folder)
    return sequences.withColumn("tokens_sha256", F.sha2("tokens", 256)).drop("tokens")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predicted = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag the one to keep in each group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = F.struct(quantize(F.col("embedding"), scale=1024).alias("vector"))
    vectors = embeddings.select("vec_id", expand_struct(quantized))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    metrics = materialize_rows(
        compute_mixing_metrics(read_table(spark, data_dir, "documents")).drop("row")
    )
    return mix_sources(metrics, MIX_CONFIG).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "document.source",
    )


def compute_mixing_metrics(documents: DataFrame) -> DataFrame:
    """Return each ``row`` with its word count as ``size`` and a ``quality`` score.

    The score penalizes repeated words and words that end in unusual punctuation.
    """
    counts = expand_struct(text_statistics(text_or_empty()))
    stats = documents.select(F.struct("*").alias("row"), "doc_id", "source", counts)
    size = F.col("n_words")
    quality = F.try_divide("n_plain_words", size) * (
        1 - F.try_divide("n_repeat_words", size)
    )
    return stats.select(
        "row", "doc_id", "source", size.alias("size"), quality.alias("quality")
    )


def tokenize_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ``ids``, with SHA-256 digests for auditing."""
    model = pieces.PieceModel.from_file(
        _resolve_tokenizer_path(tokenizer_dir, SENTENCEPIECE_MODEL_FILE)
    )
    ids = F.col("ids")
    return pieces.encode(documents, model, decode=True).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        ids,
    )


def _resolve_tokenizer_path(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)

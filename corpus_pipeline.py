"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.mixing import mix_sources
from larder.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from larder.llm.passages import remove_repeated_passages
from larder.llm.quality import fit_quality_model, score_quality
from larder.llm.queries import MIX_CONFIG, tokenize_with_digests, compute_mixing_metrics
from larder.llm.storage import read_table, materialize_rows


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and short texts."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage and drop documents that this empties.

    ``n_chars`` is recomputed for modified texts. Other rows, including null and empty texts, pass
    through unchanged.
    """
    is_modified = F.col("removed_words") > 0
    deduped = remove_repeated_passages(docs).filter(
        ~is_modified | F.expr("removed_words < n_words")
    )
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", F.length("text").cast("long"))
    document = F.when(is_modified, updated_doc).otherwise(F.col("document"))
    return deduped.select(document.alias("document")).select("document.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target weights, with up to three copies per row. Drop rows with no words."""
    mixed = mix_sources(compute_mixing_metrics(docs), MIX_CONFIG).filter("copies > 0")
    return mixed.select(
        "document.row", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids and digests for every row, including duplicates. Null texts have no ids."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_rows(stage(spark, docs, sf_dir))
    return docs

"""Naive Bayes classification of short texts, with the model stored as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import total
from larder.operators.joins import join_dimension


def extract_distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words, where a word is a run of letters."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
    )


def predict_labels(
    training_df: DataFrame,
    texts_df: DataFrame,
    labels: Sequence[str],
    smoothing: float = 2.0,
) -> DataFrame:
    """Predict the most probable ``label`` per distinct ``text``, or null without training rows.

    ``training_df`` has ``text`` and ``label`` columns, with each label one of ``labels``. Word
    statistics are joined to the texts and never collected, so the vocabulary can be of any size.

    A word's score is the log lift of a label's probability over its prior. Each word also gets
    ``smoothing`` pseudo-counts distributed according to the priors, which down-weights rare words.
    """
    label_counts = dict(
        training_df.filter(F.col("label").isin(*labels))
        .groupBy("label")
        .count()
        .collect()
    )
    priors = {
        label: label_counts[label] / sum(label_counts.values())
        for label in sorted(label_counts)
    }
    distinct_texts = texts_df.select("text").distinct()
    if not priors:
        return distinct_texts.withColumn("label", F.lit(None).cast("string"))

    def compute_log_lift(label: str, prior: float) -> Column:
        smoothed_count = F.count_if(F.col("label") == label) + smoothing * prior
        return F.log(smoothed_count / (F.count("*") + smoothing) / prior).cast(
            "decimal(18, 9)"
        )

    word_lifts = (
        training_df.select(
            "label", F.explode(extract_distinct_words("text")).alias("word")
        )
        .groupBy("word")
        .agg(
            F.array(*[compute_log_lift(*entry) for entry in priors.items()]).alias(
                "lifts"
            )
        )
    )
    words = distinct_texts.select(
        "text", F.explode_outer(extract_distinct_words("text")).alias("word")
    )
    label_scores = [
        F.struct(
            (total(F.col("lifts")[index]) + F.log(F.lit(prior))).alias("score"),
            F.lit(label).alias("label"),
        )
        for index, (label, prior) in enumerate(priors.items())
    ]
    predicted_label = F.array_max(F.array(*label_scores))["label"]
    return (
        join_dimension(words, word_lifts, ["word"])
        .groupBy("text")
        .agg(predicted_label.alias("label"))
    )

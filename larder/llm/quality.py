"""Quality filtering with two fixed rules and an isolation forest over the rule statistics.

The forest is trained on a bounded sample of documents labelled good. Its anomaly threshold is
then calibrated on all labelled documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import (
    expand_struct,
    apply_arrow_batched,
    to_struct_array,
    text_or_empty,
)
from larder.llm.isolation_forest import IsolationForest
from larder.llm.storage import materialize_rows
from larder.llm.text_statistics import (
    COUNTS,
    COUNTS_SCHEMA,
    count_statistics,
    text_statistics,
)
from larder.operators.joins import join_dimension

# Forest features as (numerator, denominator, tolerance). Differences within tolerance are ignored.
_RATIO_FEATURES = (
    ("word_chars", "n_words", 0.25),
    ("n_symbols", "n_words", 0.02),
    ("n_dup_lines", "n_lines", 0.1),
    ("n_repeat_words", "n_words", 0.1),
    ("n_punctuation", "word_chars", 0.01),
    ("n_plain_words", "n_words", 0.02),
)
_VERDICT_SCHEMA = "base_failed boolean, anomaly double, kept boolean"
_SCORE_STEPS = 1000
_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class QualityModel:
    """Document quality filter. Without a forest, only the two base rules apply."""

    min_words: int = 50
    max_repeat_percent: int = 50
    forest: IsolationForest | None = None
    max_anomaly: float = 1.0

    def fails_base_rules[T: (Column, np.ndarray)](self, counts: Mapping[str, T]) -> T:
        n_words = counts["n_words"]
        n_repeats = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )

    def anomaly(self, counts: Mapping[str, np.ndarray]) -> np.ndarray:
        features = _build_features(counts)
        if self.forest is None:
            return np.zeros(len(features))
        batches = np.array_split(features, 1 + len(features) // _SCORING_BATCH_SIZE)
        return np.concatenate([self.forest.anomaly(batch) for batch in batches])

    def verdict(self, counts: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        base_failed = self.fails_base_rules(counts)
        scores = self.anomaly(counts)
        passed = ~base_failed & (scores <= self.max_anomaly)
        return {"base_failed": base_failed, "anomaly": scores, "kept": passed}


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``COUNTS`` per row. Materialize to reuse for fitting and scoring."""
    return documents.select("doc_id", expand_struct(text_statistics(text_or_empty())))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, **options: object
) -> QualityModel:
    """Compute the rule statistics and fit a model with :func:`fit_from_statistics`."""
    return fit_from_statistics(compute_rule_statistics(documents), labels, **options)


def fit_from_statistics(
    statistics: DataFrame,
    labels: DataFrame,
    base_model: QualityModel = QualityModel(),
    sample_rows: int = 20_000,
    n_trees: int = 128,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that detects low-quality documents among those that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). Null labels are ignored, and a document with
    conflicting labels counts as bad. At most ``sample_rows`` rows of counts, sampled by hash, are
    collected to the driver. With fewer than two good documents, no forest is trained. With no bad
    documents, the forest rejects only documents more anomalous than every good one.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    passing = statistics.filter(~base_model.fails_base_rules(statistics)).select(
        "doc_id", *COUNTS
    )
    labelled = materialize_rows(
        join_dimension(passing, doc_labels, ["doc_id"], how="inner")
    )

    positives = labelled.filter("good").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), *COUNTS
    )
    sample = positives.limit(sample_rows).toArrow()
    if len(sample) < 2:
        return base_model
    features = _build_features({name: sample[name].to_numpy() for name in COUNTS})
    tolerances = np.array([tolerance for _, _, tolerance in _RATIO_FEATURES])
    forest = IsolationForest.grow(features, tolerances, n_trees, rows_per_tree, seed)
    model = replace(base_model, forest=forest)
    return replace(model, max_anomaly=_calibrate_threshold(labelled, model))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score the quality of each document, without a shuffle.

    Returns the input row as a ``document`` struct, its counts, ``base_failed``, ``anomaly`` and
    ``kept``. Null and empty texts have no words and fail the base rules; long texts are not
    truncated. Duplicate rows and rows with a null id are scored like any other. A score equal to
    the threshold passes.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = count_statistics(texts)
        return to_struct_array(**counts, **model.verdict(counts))

    result = apply_arrow_batched(
        score_batch, f"{COUNTS_SCHEMA}, {_VERDICT_SCHEMA}", text_or_empty()
    )
    return documents.select(F.struct("*").alias("document"), expand_struct(result))


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Score each ``doc_id`` like :func:`score_quality`, without rescanning the texts."""
    return statistics.select(
        "doc_id", *COUNTS, expand_struct(_predict_from_counts(model))
    )


def _predict_from_counts(model: QualityModel) -> Column:
    def score_batch(*columns: pa.Array) -> pa.Array:
        return to_struct_array(
            **model.verdict(dict(zip(COUNTS, map(np.asarray, columns), strict=True)))
        )

    return F.arrow_udf(score_batch, _VERDICT_SCHEMA)(*COUNTS)


def _build_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in _RATIO_FEATURES
    ]
    return np.column_stack(ratios)


def _calibrate_threshold(labelled: DataFrame, model: QualityModel) -> float:
    """Return the median of the thresholds that misclassify the fewest labelled documents."""
    bin_col = F.ceil(_predict_from_counts(model)["anomaly"] * _SCORE_STEPS).alias(
        "step"
    )
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for label, idx, count in (
        labelled.select("good", bin_col).groupBy("good", "step").count().collect()
    ):
        histogram[int(label), idx] = count
    false_positives, true_positives = histogram.cumsum(axis=1)
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)

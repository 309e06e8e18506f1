"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a naive Bayes classifier over
hashed byte n-grams. The predicted language is the one whose codeword is nearest to the predicted
bits. Distances use loss-weighted decoding (Escalera, Pujol and Radeva, 2008): each bit's loss is
weighted by that bit's training accuracy for the language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import (
    expand_struct,
    flatten_bytes,
    to_list_array,
    apply_arrow_batched,
    segment_sums,
    slice_by_bytes,
    to_struct_array,
    sanitize_utf8,
)

UNDETERMINED = "und"
NGRAM_SIZES = (2, 4)
BUCKET_BITS = 17

_LETTER = r"\p{L}"
_SMOOTHING = 0.01
# Confidence saturates at this many n-grams, so long mixed-language texts stay ambiguous.
_FULL_CONFIDENCE_NGRAMS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` (+1 or -1) and ``trust`` (bit reliability) are indexed by (language, bit), and
    ``weights`` by (bit, n-gram bucket).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each bit is +1, indexed by (text, bit)."""
        buckets, offsets = _hash_ngrams(texts)
        sums = np.column_stack(
            [segment_sums(w.take(buckets), offsets, float) for w in self.weights]
        )
        ngram_counts = np.maximum(np.diff(offsets), 1)[:, None]
        return (
            sums
            / ngram_counts
            * np.sqrt(np.minimum(ngram_counts, _FULL_CONFIDENCE_NGRAMS))
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted logistic loss, indexed by (text, language)."""
        positive_loss = (
            np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
        )
        return (
            positive_loss
            + np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
        )


def make_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build an exhaustive code for up to five languages, or pick the best of 100 random codes."""
    if n_languages <= 5:
        splits = np.arange(1, max(2, 2**n_languages // 2))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(seed)
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(examples: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model on all rows with a non-null ``lang`` and at least one letter in ``text``.

    Only counts per language and hash bucket are collected to the driver. To bound their size, more
    than ``max_languages`` languages raise ``ValueError``.
    """
    examples = examples.select(
        F.col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    examples = examples.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, gram int, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    profiles = totals.groupBy("lang").agg(
        F.collect_list(F.struct("gram", "count")).alias("grams")
    )
    profiles = profiles.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(profiles) > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")

    frequencies = np.full(
        (len(profiles), 1 << BUCKET_BITS), _SMOOTHING / (1 << BUCKET_BITS)
    )
    for language_frequencies, profile in zip(
        frequencies, profiles["grams"], strict=True
    ):
        buckets, counts = map(np.asarray, profile.values.flatten())
        language_frequencies[buckets] += counts / counts.sum()
    codewords = make_codewords(len(profiles))
    weights = np.array(
        [_log_odds(frequencies, bit > 0) for bit in codewords.T], np.float32
    )
    languages = tuple(profiles["lang"].to_pylist())
    model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
    return replace(model, trust=_estimate_bit_reliability(examples, model))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_distance_gap: float = 1.0
) -> DataFrame:
    """Predict the language of each document.

    Returns one row per input row with ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous``. A prediction is ambiguous if the two smallest codeword distances differ by less
    than ``min_distance_gap``. Ties go to the language that sorts first.

    Texts that are null or contain no letters are labelled ``und``, marked ambiguous and scored 0,
    as are all texts if the model has no languages. Predictions depend only on the text, which is
    never truncated.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> pa.Array:
        distances = np.full((len(texts), len(labels) + 1), np.inf)
        distances[:, :-2] = model.distances(model.margins(texts))
        nearest, second_nearest = np.sort(distances)[:, :2].T
        valid = np.asarray(pc.match_substring_regex(texts, _LETTER)) & (
            nearest < np.inf
        )
        score = np.zeros(len(texts))
        score[valid] = 1 / np.exp(nearest[valid, None] - distances[valid]).sum(axis=1)
        return to_struct_array(
            lang_pred=pa.array(
                labels[np.where(valid, distances.argmin(axis=1), -1)], pa.string()
            ),
            score=score.round(9),
            ambiguous=~valid | (second_nearest < nearest + min_distance_gap),
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return documents.select(
        "doc_id",
        expand_struct(apply_arrow_batched(predict_batch, schema, sanitize_utf8())),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of the lowercased texts and return bucket ids and per-text offsets."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = flatten_bytes(pc.binary_join_element_wise("   ", lowercased, ""))
    padded = np.append(data, np.frombuffer(b"   ", np.uint8))
    byte_windows = np.ndarray(len(data), "<u4", padded, strides=1).copy()
    buckets = np.empty((len(data), len(NGRAM_SIZES)), np.intp)
    for column, size in enumerate(NGRAM_SIZES):
        ngrams = byte_windows & np.uint32((1 << 8 * size) - 1)
        buckets[:, column] = ngrams * np.uint32(0x9E3779B1) >> np.uint32(
            32 - BUCKET_BITS
        )
    return buckets.ravel(), offsets * len(NGRAM_SIZES)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = sum(
                np.bincount(
                    _hash_ngrams(texts[row_slice])[0], minlength=1 << BUCKET_BITS
                )
                for row_slice in slice_by_bytes(texts)
            )
            buckets = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "gram": buckets,
                    "count": counts[buckets],
                }
            )


def _log_odds(frequencies: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Compute naive Bayes log-odds of the positive languages vs. the rest, weighted equally."""
    if is_positive.all():
        return np.zeros(frequencies.shape[1])
    return np.log(
        frequencies[is_positive].mean(axis=0) / frequencies[~is_positive].mean(axis=0)
    )


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy for each language, normalised to sum to 1 per language."""

    def predict_bits(texts: pa.Array) -> pa.Array:
        is_set = model.margins(texts) > 0
        return to_list_array(
            is_set.ravel(), np.arange(len(texts) + 1) * is_set.shape[1]
        )

    bits = F.posexplode(
        apply_arrow_batched(predict_bits, "array<boolean>", F.col("text"))
    ).alias("bit", "is_set")
    prediction_counts = (
        examples.select("lang", bits).groupBy("lang", "bit", "is_set").count()
    )
    correct_counts = np.ones(model.codewords.shape)
    for language, bit, is_set, count in prediction_counts.collect():
        lang_idx = model.languages.index(language)
        correct_counts[lang_idx, bit] += count * (
            is_set == (model.codewords[lang_idx, bit] > 0)
        )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)

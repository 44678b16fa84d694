"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are learned by FTRL-Proximal with L1 and L2 penalties (McMahan et al., "Ad Click Prediction:
a View from the Trenches", 2013), and probabilities are calibrated by temperature scaling (Guo et
al., "On Calibration of Modern Neural Networks", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redtag.llm.tasks import apply_scalar_udf, share
from redtag.sources.scratch import materialize

UNDETERMINED = "und"

_CHUNK_CHARS = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(0.05, 20, 121)

GramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier.

    Document frequencies are computed from all labelled rows. At most ``examples_per_language``
    distinct, untruncated texts are sampled per language, and one in ``calibration_every`` is held
    out to fit the temperature. Every task holds the weights of all languages, so input with more
    than ``max_languages`` languages is rejected as a labelling error.
    """

    longest_gram: int = 3
    feature_bits: int = 18
    examples_per_language: int = 2000
    calibration_every: int = 5
    examples_per_shard: int = 1000
    epochs: int = 3
    learning_rate: float = 2.0
    rate_smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    max_languages: int = 1000


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model. The weights of feature f are ``weights[rows[f]]``; row 0 is all zeros."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = _tf_idf(text, self.idf, self.settings)
        return values @ self.weights.take(self.rows.take(features), axis=0)

    def classify(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature)
        best = probabilities.argmax()
        return self.languages[best], float(probabilities[best])


def train_language_classifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageClassifier:
    """Train a classifier on rows with a non-null ``lang`` and a ``text`` that contains a letter.

    Other columns are ignored, and duplicate texts count as one example. If no rows qualify, the
    model has no languages. Raises `ValueError` if there are more than ``settings.max_languages``
    languages.
    """
    labelled = docs.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").alias("lang")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = labelled.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    lang_counts = lang_counts.orderBy("lang").take(settings.max_languages + 1)
    if len(lang_counts) > settings.max_languages:
        raise ValueError(
            f"lang has more than max_languages = {settings.max_languages} values"
        )
    languages = tuple(language for language, _, _ in lang_counts)
    idf = _compute_idf(labelled, sum(count for _, count, _ in lang_counts), settings)
    feature_to_row = np.zeros(len(idf), np.int32)
    if not languages:
        return LanguageClassifier(
            settings, languages, idf, feature_to_row, np.zeros((1, 0))
        )

    distinct_counts = [count for _, _, count in lang_counts]
    examples = materialize(
        _sample_examples(labelled, languages, distinct_counts, settings), "examples"
    )
    sample_size = sum(
        min(count, settings.examples_per_language) for count in distinct_counts
    )
    num_shards = -(-sample_size // settings.examples_per_shard)
    is_holdout = F.col("draw") % settings.calibration_every == 0
    fitted = _fit_weights(
        examples.filter(~is_holdout), idf, len(languages), num_shards, settings
    )
    active_features, row_indices = np.unique(
        fitted["feature"].to_numpy(), return_inverse=True
    )
    feature_to_row[active_features] = np.arange(1, len(active_features) + 1)
    weights = np.zeros((len(active_features) + 1, len(languages)))
    weights[row_indices + 1, fitted["label"].to_numpy()] = fitted["weight"].to_numpy()
    model = LanguageClassifier(settings, languages, idf, feature_to_row, weights)
    return replace(
        model, temperature=_calibrate_temperature(examples.filter(is_holdout), model)
    )


def predict_language(
    spark: SparkSession, model: LanguageClassifier, text: Column | str = "text"
) -> Column:
    """Return a struct column of ``lang_pred`` and its calibrated probability ``score``.

    The full text is classified. Null text, text without letters, or a model without languages gives
    ``und`` and 0. Ties go to the language that sorts first.
    """
    shared_model = share(spark, model)
    return apply_scalar_udf(
        lambda value: shared_model.value.classify(value),
        "struct<lang_pred: string, score: double>",
        F.make_valid_utf8(text),
    )


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Return ``doc_id`` and the `predict_language` fields for every input row.

    Duplicate rows and rows with a null id are kept. Other input columns are ignored, and empty
    input produces empty output.
    """
    prediction = predict_language(docs.sparkSession, model)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def count_ngrams(
    text: str, settings: LanguageSettings, chunk_chars: int = _CHUNK_CHARS
) -> GramCounts:
    """Return the distinct hashed character n-grams of the full text and their counts.

    The text is processed in chunks, as hashing it all at once would use 40x its size in memory.
    """
    padded = f" {text.lower()} "
    chunk_span = chunk_chars + settings.longest_gram - 1

    def count_chunk(first: int) -> GramCounts:
        code_points = np.frombuffer(
            padded[first : first + chunk_span].encode("utf-32-le"), "<u4"
        )
        ngrams = [code_points * _HASH_MULTIPLIER]
        for length in range(1, settings.longest_gram):
            prefixes = ngrams[-1][:-1]
            ngrams.append(
                ((prefixes ^ prefixes >> 15) + code_points[length:]) * _HASH_MULTIPLIER
            )
        hashes = np.concatenate([ngram_hashes[:chunk_chars] for ngram_hashes in ngrams])
        return np.unique(hashes >> 32 - settings.feature_bits, return_counts=True)

    return reduce(_merge_counts, map(count_chunk, range(0, len(padded), chunk_chars)))


def _merge_counts(first: GramCounts, second: GramCounts) -> GramCounts:
    features, counts = map(np.concatenate, zip(first, second))
    unique_features, inverse = np.unique(features, return_inverse=True)
    return unique_features, np.bincount(inverse, counts).astype(np.int64)


def _tf_idf(
    text: str, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = count_ngrams(text, settings)
    values = (1 + np.log(counts)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(
    texts: DataFrame, num_docs: int, settings: LanguageSettings
) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << settings.feature_bits, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[count_ngrams(text.as_py(), settings)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(1 << settings.feature_bits)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _sample_examples(
    labelled: DataFrame,
    languages: tuple[str, ...],
    sizes: list[int],
    settings: LanguageSettings,
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, ranked from 1 in ``draw``."""
    sample_size = settings.examples_per_language
    fractions = F.lit([1.25 * sample_size / size for size in sizes])
    label = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast("int")
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    return (
        labelled.select("text", label.alias("label"), sample_key.alias("ticket"))
        .filter(F.col("ticket") < F.get(fractions, "label"))
        .distinct()
        .withColumn(
            "draw", F.row_number().over(Window.partitionBy("label").orderBy("ticket"))
        )
        .filter(F.col("draw") <= sample_size)
    )


def _fit_weights(
    examples: DataFrame,
    idf: np.ndarray,
    num_labels: int,
    num_shards: int,
    settings: LanguageSettings,
) -> pa.Table:
    """Run FTRL on each shard, average the shards' accumulators, and solve for the weights."""
    shared_idf = share(examples.sparkSession, idf)
    accumulators = (
        examples.withColumn("shard", F.pmod(F.xxhash64("draw"), F.lit(num_shards)))
        .withColumn("turn", F.xxhash64("label", "draw"))
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _run_ftrl(rows, shared_idf.value, num_labels, settings),
            "feature long, label long, z double, n double",
        )
    )
    damping = (
        settings.rate_smoothing + F.sqrt("n")
    ) / settings.learning_rate + settings.l2
    weight = (F.signum("z") * settings.l1 - F.col("z")) / damping
    return (
        accumulators.groupBy("feature", "label")
        .agg(*((F.sum(name) / num_shards).alias(name) for name in "zn"))
        .filter(F.abs("z") > settings.l1)
        .select("feature", "label", weight.cast("float").alias("weight"))
        .toArrow()
    )


def _run_ftrl(
    rows: pa.Table, idf: np.ndarray, num_labels: int, settings: LanguageSettings
) -> pa.Table:
    """Return one shard's adjusted gradient sums ``z`` and squared gradient sums ``n``."""
    rows = rows.sort_by("turn")
    vectors = [_tf_idf(text.as_py(), idf, settings) for text in rows["text"]]
    features = np.unique(np.concatenate([feature_ids for feature_ids, _ in vectors]))
    vectors = [
        (np.searchsorted(features, feature_ids), values)
        for feature_ids, values in vectors
    ]
    z, n = np.zeros((2, len(features), num_labels))
    for (indices, values), label in [
        *zip(vectors, rows["label"].to_pylist())
    ] * settings.epochs:
        z_i = z.take(indices, axis=0)
        n_i = n.take(indices, axis=0)
        sqrt_n = np.sqrt(n_i)
        damping = (
            settings.rate_smoothing + sqrt_n
        ) / settings.learning_rate + settings.l2
        weights = (z_i.clip(-settings.l1, settings.l1) - z_i) / damping
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n[indices] = n_i = n_i + gradient**2
        z[indices] = (
            z_i + gradient - (np.sqrt(n_i) - sqrt_n) / settings.learning_rate * weights
        )
    return pa.table(
        {
            "feature": np.repeat(features.astype(np.int64), num_labels),
            "label": np.tile(np.arange(num_labels), len(features)),
            "z": z.ravel(),
            "n": n.ravel(),
        }
    )


def _calibrate_temperature(examples: DataFrame, model: LanguageClassifier) -> float:
    """Return the temperature that minimises log loss on held-out examples.

    As in Platt scaling, labels are smoothed with a pseudocount of one error, so that a model that
    classifies every example correctly doesn't become overconfident.
    """
    count = examples.count()
    if not count:
        return 1.0
    shared_model = share(examples.sparkSession, model)
    smoothing = 1 / (count + 2)

    def compute_losses(text: str, label: int) -> np.ndarray:
        scaled = shared_model.value.logits(text) / _TEMPERATURES[:, None]
        neg_log_probs = np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled
        return (1 - smoothing) * neg_log_probs[
            :, label
        ] + smoothing * neg_log_probs.mean(axis=1)

    losses = apply_scalar_udf(
        compute_losses, "array<double>", F.col("text"), F.col("label")
    )
    by_temperature = examples.select(F.posexplode_outer(losses)).groupBy("pos")
    totals = by_temperature.agg(F.sum("col").alias("loss"))
    return float(_TEMPERATURES[totals.orderBy("loss", "pos").first()["pos"]])

import math
import struct
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from redtag.llm import queries
from redtag.llm.language import (
    LanguageSettings,
    count_ngrams,
    identify_languages,
    train_language_classifier,
)
from tests.llm.corpus import create_corpus_database, documents, generate_text
from tests.support import assert_same_rows

# Synthetic languages; the first two share half their syllables.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu",
    "ta": "ta ti tu sha shi shu",
    "zh": "жа жи да ди",
}
SMALL_SETTINGS = LanguageSettings(
    feature_bits=14, examples_per_language=300, examples_per_shard=400
)


def make_labelled_rows(seeds):
    return [
        (seed, generate_text(seed, 1 + seed % 4, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "ka"),
        (1, "123", "digits"),
        (2, "kaki", None),
        *[(3, "kaka", "ka")] * 900,
    ]
    return train_language_classifier(
        documents(spark, make_labelled_rows(range(700)) + edge_cases), SMALL_SETTINGS
    )


def test_scores_are_calibrated_on_unseen_texts(model):
    predictions = [
        (*model.classify(text), lang)
        for _, text, lang in make_labelled_rows(range(5000, 6000))
    ]
    accuracy = np.mean(
        [predicted_lang == lang for predicted_lang, _, lang in predictions]
    )
    assert model.languages == ("ka", "ta", "zh") and 0.9 < accuracy < 1
    assert np.mean([score for _, score, _ in predictions]) == pytest.approx(
        accuracy, abs=0.04
    )


def test_l1_penalty_increases_sparsity(spark, model):
    high_l1_config = LanguageSettings(**vars(SMALL_SETTINGS) | {"l1": 2.0})
    sparse_model = train_language_classifier(
        documents(spark, make_labelled_rows(range(700))), high_l1_config
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )
    assert sparse_model.classify("kaku kiki")[0] == "ka"


def train_reference_model(rows, config):
    """Train a dict-based FTRL model one example at a time. Return its IDF, weights and temperature."""
    languages = sorted({lang for *_, lang in rows})
    counts = {text: dict(zip(*count_ngrams(text, config))) for _, text, _ in rows}
    doc_freq = Counter(feature for _, text, _ in rows for feature in counts[text])
    idf = {
        feature: 1 + math.log((1 + len(rows)) / (1 + n))
        for feature, n in doc_freq.items()
    }

    def hash_bytes(data, seed=42):
        return xxhash.xxh64_intdigest(data, seed)

    training_set, calibration_set = [], []
    for label, language in enumerate(languages):
        texts = {text for _, text, lang in rows if lang == language}
        for rank, text in enumerate(
            sorted(texts, key=lambda text: hash_bytes(text.encode())), 1
        ):
            values = {f: (1 + math.log(n)) * idf[f] for f, n in counts[text].items()}
            values = {
                f: value / math.hypot(*values.values()) for f, value in values.items()
            }
            sort_key = (
                hash_bytes(
                    struct.pack("<i", rank), hash_bytes(struct.pack("<i", label))
                )
                ^ 1 << 63
            )
            (training_set if rank % 5 else calibration_set).append(
                (sort_key, label, values)
            )

    z, n = Counter(), Counter()

    def compute_weight(key):
        damping = (
            config.rate_smoothing + math.sqrt(n[key])
        ) / config.learning_rate + config.l2
        return -math.copysign(max(abs(z[key]) - config.l1, 0), z[key]) / damping

    def predict_proba(values, temperature=1):
        logits = (
            sum(x * compute_weight((f, k)) for f, x in values.items())
            for k in range(len(languages))
        )
        exp_logits = [math.exp(logit / temperature) for logit in logits]
        return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]

    for _, label, values in sorted(training_set) * config.epochs:
        for k, probability in enumerate(predict_proba(values)):
            for feature, value in values.items():
                key, gradient = (feature, k), (probability - (k == label)) * value
                sigma = (
                    math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
                ) / config.learning_rate
                z[key] += gradient - sigma * compute_weight(key)
                n[key] += gradient**2

    def compute_loss(temperature):
        smoothing = 1 / (len(calibration_set) + 2)
        log_losses = (
            (-np.log(predict_proba(x, temperature)), label)
            for _, label, x in calibration_set
        )
        return sum(
            (1 - smoothing) * losses[label] + smoothing * losses.mean()
            for losses, label in log_losses
        )

    return (
        idf,
        {key: compute_weight(key) for key in z},
        min(np.geomspace(0.05, 20, 121), key=compute_loss),
    )


def test_training_matches_reference_ftrl(spark):
    rows = make_labelled_rows(range(40))
    model = train_language_classifier(documents(spark, rows), SMALL_SETTINGS)
    idf, weights, temperature = train_reference_model(rows, SMALL_SETTINGS)
    assert {feature: model.idf[feature] for feature in idf} == pytest.approx(idf)
    actual_weights = {
        (f, label): model.weights[model.rows[f], label] for f, label in weights
    }
    assert actual_weights == pytest.approx(weights, abs=1e-4)
    assert model.temperature == pytest.approx(temperature)


def test_ties_resolve_to_first_language(model):
    tied_model = replace(model, weights=model.weights[:, [0, 2, 2]])
    assert tied_model.classify("жади дижа") == ("ta", pytest.approx(0.5, abs=0.05))


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages = 2"):
        train_language_classifier(
            documents(spark, make_labelled_rows([1])),
            replace(SMALL_SETTINGS, max_languages=2),
        )


def test_classifies_edge_cases_and_long_texts_without_truncation(spark, model):
    mostly_zh = "kaki " * 2000 + generate_text(1, 50_000, SYLLABLES["zh"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "ЖАДИ"),
        (4, mostly_zh, "ka"),
        (2, ""),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert_same_rows(
        [(row.doc_id, row.lang_pred, round(row.score)) for row in predictions],
        [
            (1, "und", 0),
            (2, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "zh", 1),
            (4, "zh", 1),
        ],
    )
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, guess", [([], ("und", 0)), ([(1, "kaki", "ka")], ("ka", 1))]
)
def test_trains_with_zero_or_one_language(spark, rows, guess):
    assert (
        train_language_classifier(documents(spark, rows), SMALL_SETTINGS).classify(
            "tatu"
        )
        == guess
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    true_labels = dict(
        create_corpus_database(sample_dir)
        .sql("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


@settings(deadline=None)
@given(st.text("abİΣж😀 ", max_size=40), st.integers(1, 9))
def test_ngram_counts_are_independent_of_chunk_size(text, chunk_size):
    config = LanguageSettings(feature_bits=32)
    padded = f" {text.lower()} "
    expected_counts = Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    features, counts = count_ngrams(text, config, chunk_size)
    assert sorted(counts) == sorted(expected_counts.values())
    assert np.array_equal((features, counts), count_ngrams(text, config))

"""PII detection and masking with weak supervision, using only built-in Spark functions.

High-recall patterns generate candidate spans. Regex, checksum, gazetteer and context labelers vote
on each. Spark counts the vote patterns across the corpus; those counts are used to estimate labeler
accuracies and train a span classifier, which then runs as a column expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.columns import let, null_to_empty, running
from redtag.llm.personal_kinds import NON_PII_CUES, KINDS, UNITS, PiiKind
from redtag.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic_regression,
    log_odds,
    logistic,
)

LABELERS = ("regex", "checksum", "gazetteer", "context_before", "context_after")
SPAN_FEATURES = ("long", "punctuated", "assigned")

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """A linear model over labeler votes and span features, with a bias for each PII kind."""

    accuracies: Mapping[str, float]
    weights: Mapping[str, float]
    biases: Mapping[str, float]


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train a classifier on the candidate spans in the ``text`` column.

    With no candidates, all labelers get equal weight. Only the count for each combination of kind,
    votes and features is collected to the driver: under 20,000 rows.
    """
    candidates = docs.select(F.inline(let(null_to_empty(), _find_candidates)))
    patterns = sorted(candidates.groupBy("kind", "signals").count().collect())
    names = (*LABELERS, *SPAN_FEATURES)
    kinds = np.eye(len(KINDS))[[row["kind"] for row in patterns]]
    features = np.array([row["signals"] for row in patterns], float).reshape(
        -1, len(names)
    )
    counts = np.array([row["count"] for row in patterns], float)

    votes = features[:, : len(LABELERS)]
    accuracies = estimate_accuracies(votes, counts)
    soft_labels = logistic(votes @ log_odds(accuracies))
    prior = np.pad(log_odds(accuracies), (0, len(SPAN_FEATURES) + len(KINDS)))
    sample_weights = counts * votes.any(axis=1)
    coefs = fit_logistic_regression(
        np.hstack([features, kinds]), soft_labels, sample_weights, prior
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist())),
        dict(zip(names, coefs)),
        {kind.name: bias for kind, bias in zip(KINDS, coefs[len(names) :])},
    )


def detect_pii_spans(model: SpanClassifier, text: Column | str = "text") -> Column:
    """Return the PII spans in the full text as an array of (kind, start, end, definite, probability).

    Offsets are in code points, end exclusive. Spans are sorted by start, then in `KINDS` order. Valid
    e-mail addresses, IP addresses, card and international phone numbers are definite, and always
    reported. Other candidates need at least one positive vote and a probability above 0.5, and are
    dropped if contained in an earlier span. Null or empty text has no spans.
    """
    names, definite, biases = (
        F.lit(list(values))
        for values in zip(
            *((kind.name, kind.definite, model.biases[kind.name]) for kind in KINDS)
        )
    )

    def classify(candidate: Column) -> Column:
        terms = (
            candidate["signals"][i] * weight
            for i, weight in enumerate(model.weights.values())
        )
        probability = 1 / (1 + F.exp(-sum(terms, biases[candidate["kind"]])))
        has_positive_vote = F.array_contains(
            F.slice(candidate["signals"], 1, len(LABELERS)), 1
        )
        span = F.struct(
            names[candidate["kind"]].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            definite[candidate["kind"]].alias("definite"),
            probability.alias("probability"),
        )
        return F.when(
            definite[candidate["kind"]] | (has_positive_vote & (probability > 0.5)),
            span,
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["definite"] | (s["end"] > max_ends[i])
            ),
        )

    candidates = F.sort_array(let(null_to_empty(text), _find_candidates))
    return let(
        F.filter(F.transform(candidates, classify), lambda span: span.isNotNull()),
        drop_nested_spans,
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``; null stays null.

    Overlapping spans are merged and labeled with the kind of the first.
    """

    def replace_spans(bound_spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = slice_text(max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, label))

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(bound_spans, render_segment), ""), suffix
        )

    def apply_mask(bound_spans: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("chars"),
            _running_max_ends(bound_spans).alias("reach"),
        )
        masked_text = let(
            inputs, lambda x: replace_spans(bound_spans, x["chars"], x["reach"])
        )
        return F.when(F.size(bound_spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_mask)


def find_personal_data(
    docs: DataFrame, model: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and ``masked_text`` per row, including duplicates and null ids.

    If no model is given, one is trained on ``docs``. Other input columns are ignored, and empty
    input returns an empty DataFrame.
    """
    spans = detect_pii_spans(model or train_span_classifier(docs))
    return docs.select("doc_id", "text", spans.alias("spans")).select(
        "doc_id",
        "spans",
        mask_spans(F.col("text"), F.col("spans")).alias("masked_text"),
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return running(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _find_candidates(text: Column) -> Column:
    return F.concat(
        *(
            _find_candidates_of_kind(index, kind, text)
            for index, kind in enumerate(KINDS)
        )
    )


def _find_candidates_of_kind(kind_index: int, kind: PiiKind, text: Column) -> Column:
    """Find candidates of one kind, computing offsets as a cumulative sum of match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            before = F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS)
            after = F.substring(gaps[i + 1], 1, _CONTEXT_CHARS)
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                F.lit(kind_index).alias("kind"),
                end.alias("end"),
                _build_feature_vector(kind, values[i], before, after).alias("signals"),
            )

        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        candidates = F.transform(
            running(end_deltas, lambda a, b: a + b), build_candidate
        )
        if kind.definite:
            return F.filter(
                candidates, lambda c: c["signals"][LABELERS.index("checksum")] >= 0
            )
        return candidates

    def locate_if_nonempty(values: Column) -> Column:
        gaps = F.split(text, kind.pattern)
        return F.when(
            F.size(values) > 0, let(gaps, lambda bound: locate_matches(values, bound))
        )

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    return F.coalesce(
        F.when(text.rlike(kind.hint), let(matches, locate_if_nonempty)), F.array()
    )


def _build_feature_vector(
    kind: PiiKind, value: Column, before: Column, after: Column
) -> Column:
    """Return one candidate's `LABELERS` votes, followed by its `SPAN_FEATURES`."""

    def vote(positive: Column, negative: Column) -> Column:
        return F.when(negative, -1).when(positive, 1).otherwise(0)

    verified = kind.verify(value) if kind.verify else F.lit(None)
    return F.array(
        vote(value.rlike(kind.typical), value.rlike(kind.harmless)),
        F.coalesce(verified.cast("int") * 2 - 1, F.lit(0)),
        vote(value.rlike(kind.listed), value.rlike(kind.ruled_out)),
        vote(before.rlike(kind.cue), before.rlike(rf"(?i)\b{NON_PII_CUES}\W{{1,4}}\z")),
        vote(after.rlike(kind.sequel), after.rlike(rf"(?i)^ ?{UNITS}\b")),
        (F.length(value) >= 12).cast("int"),
        value.rlike(r"[^\p{L}0-9]").cast("int"),
        before.rlike(r"[:=]\W{0,3}\z").cast("int"),
    )

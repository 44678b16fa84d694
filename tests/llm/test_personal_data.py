"""All names, numbers, addresses and keys are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
import regex

from redtag.llm import queries
from redtag.llm.personal_data import find_personal_data, train_span_classifier
from redtag.llm.personal_kinds import NON_PII_CUES, KINDS, UNITS
from redtag.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic_regression,
    logistic,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, collect_by_key


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])
    )
    return 12 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}

MASKING_CASES = {
    "😀 Write to jo.doe+x@mail.example.org.": "😀 Write to [EMAIL].",
    "4111 1111 1111 1111 from 10.0.0.255": "[CARD] from [IP]",
    "+4222222222222 is both": "[PHONE] is both",
    "Call (555) 010-4477 today": "Call [NUMBER] today",
    "ssn 000-12-3456, phone: 55501044": "ssn [NUMBER], phone: [NUMBER]",
    "mistyped 4111111111111112": "mistyped [NUMBER]",
    "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
    "jo [at] example [dot] com": "[CONTACT]",
    'token = "0123abcd0123abcd0123abcd"': 'token = "[SECRET]"',
    "She lives at 12 Old Mill Road.": "She lives at [ADDRESS].",
    "Ask Maria Exampleton or Dr. Nobody.": "Ask [PERSON] or Dr. [PERSON].",
    "and Zorb Quuxley said no": "and [PERSON] said no",
}
NON_PII_TEXTS = [
    "Licensed under the General Public License, version 3.",
    "On 2001-06-04 New York had 8008278 people, and pi is 3.14159265.",
    "commit 0123abcd0123abcd0123abcd0123abcd0123abcd, order 123456789012",
    "999.1.1.1 and a@b and +12 34",
    "the John Example Foundation",
]


def test_definite_spans_match_reference_rules(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        *"@@..  --+_(\n😀éa0",
        "b.c",
        "17",
        "255",
        "256",
        "007",
        "1.2.",
        "+49 30 ",
        "4242",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *MASKING_CASES,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "4242-" * 4,
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), (None, "a@b.c")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
            for priority, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        counts = (
            sum(priority == kind for _, priority, _ in spans) for kind in range(4)
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(),
        )

    report = queries.personal_data_report(spark, str(tmp_path))
    assert_same_rows(report.drop("spans"), [build_expected_row(*row) for row in rows])
    assert not re.search("Python|Pandas|Arrow", report._jdf.queryExecution().toString())


def find_reference_spans(text, model):
    """Yield all PII spans in the text, labeling and classifying one candidate at a time."""
    validators = {
        kind: check for kind, (_, check) in REFERENCE_RULES.items() if kind != "email"
    }
    validators["number"] = lambda value: is_card(value) or None
    validators["iban"] = lambda value: (
        int(
            "".join(str(int(char, 36)) for char in value[4:] + value[:4] if char != " ")
        )
        % 97
        == 1
    )

    def vote(subject, positive, negative):
        matches = [
            regex.search(pattern.replace(r"\z", r"\Z"), subject)
            for pattern in (positive, negative)
        ]
        return -1 if matches[1] else bool(matches[0])

    accepted = []
    for priority, kind in enumerate(KINDS):
        gaps = regex.split(kind.pattern, text)
        for i, match in enumerate(regex.finditer(kind.pattern, text)):
            value, before, after = match[0], gaps[i][-40:], gaps[i + 1][:40]
            is_valid = validators.get(kind.name, lambda _: None)(value)
            votes = [
                vote(value, kind.typical, kind.harmless),
                {True: 1, False: -1, None: 0}[is_valid],
                vote(value, kind.listed, kind.ruled_out),
                vote(before, kind.cue, rf"(?i)\b{NON_PII_CUES}\W{{1,4}}\z"),
                vote(after, kind.sequel, rf"(?i)^ ?{UNITS}\b"),
            ]
            is_assignment = bool(re.search(r"[:=]\W{0,3}\Z", before))
            features = [*votes, len(value) >= 12, not value.isalnum(), is_assignment]
            score = model.biases[kind.name] + np.dot(
                features, list(model.weights.values())
            )
            if is_valid is not False if kind.definite else 1 in votes and score > 0:
                accepted.append((match.start(), priority, match.end(), kind))
    max_end = 0
    for start, _, end, kind in sorted(accepted):
        if kind.definite or end > max_end:
            yield f"{kind.name}:{start}:{end}"
        max_end = max(max_end, end)


def test_all_spans_match_reference_implementation(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        " ; ".join(rng.sample([*MASKING_CASES, *NON_PII_TEXTS], 3)) for _ in range(200)
    ]
    docs = documents(spark, list(enumerate(texts)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    model = train_span_classifier(docs)
    actual = collect_by_key(
        queries.personal_data_report(spark, str(tmp_path)), "doc_id", "spans"
    )
    assert actual == {
        n: ",".join(find_reference_spans(text, model)) for n, text in enumerate(texts)
    }


def test_masks_pii_and_preserves_non_pii_text(spark):
    cases = MASKING_CASES | {text: text for text in NON_PII_TEXTS + EDGE_CASE_TEXTS}
    actual = find_personal_data(documents(spark, list(enumerate(cases))))
    assert collect_by_key(actual, "doc_id", "masked_text") == dict(
        enumerate(cases.values())
    )


def test_handles_long_character_runs_and_many_spans(spark):
    runs = [
        "1" * 300_000,
        "a" * 300_000 + " @ 1",
        "1-" * 100_000 + "1x",
        "+1" + "(" * 200_000,
    ]
    cases = {text: text for text in runs} | {"é a@b.c " * 20_000: "é [EMAIL] " * 20_000}
    cases["x@" + "y." * 100_000] = "[EMAIL]."
    untrained_model = train_span_classifier(documents(spark, []))
    actual = find_personal_data(
        documents(spark, list(enumerate(cases))), untrained_model
    )
    assert collect_by_key(actual, "doc_id", "masked_text") == dict(
        enumerate(cases.values())
    )
    assert find_personal_data(documents(spark, []), untrained_model).collect() == []


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimate = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimate == pytest.approx(accuracies, abs=0.02)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.array([[1.0, 0], [1, 1], [-1, 1]])
    weights = np.array([2.0, -3])
    fitted = fit_logistic_regression(
        features, logistic(features @ weights), np.full(3, 1e9), np.zeros(2)
    )
    assert fitted == pytest.approx(weights, abs=1e-3)

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from redtag.llm import decontamination, plain_sql, queries
from redtag.llm.decontamination import find_contamination, winnow
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_corpus_database,
    documents,
    lower,
    generate_text,
)
from tests.support import assert_same_rows, collect_by_key, create_df

ITEMS_SCHEMA = "item_id long, text string"
COMPARED_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]

symbol_lists = st.lists(st.integers(0, 3), max_size=20)


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[i : i + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for i in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + width])):
                    hit_positions.update(range(i, i + width))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), 20 * len(hit_positions) >= len(words) > 0


@given(symbol_lists, symbol_lists.filter(bool), symbol_lists)
def test_shared_window_produces_shared_fingerprint(prefix, shared, suffix):
    (position,), (fingerprint,) = winnow(np.array(shared, np.uint64), len(shared))
    fingerprints = zip(
        *winnow(np.array(prefix + shared + suffix, np.uint64), len(shared))
    )
    assert (len(prefix) + position, fingerprint) in fingerprints


def test_hits_match_brute_force(spark):
    rng = random.Random(5)
    items = [
        (n, generate_text(1000 + n, n)) for n in (1, 2, 3, 5, 8, 9, 12, 13, 14, 40, 100)
    ]
    items += [
        (200, "la " * 30),
        (201, None),
        (202, "?!"),
        (None, generate_text(3, 15)),
        items[-1],
    ]
    items += [(203, items[9][1]), (204, "École 😀")]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 12,
        "La, " * 3000,
        f"{generate_text(9, 20_000)} {items[7][1]}",
    ]
    for _, text in items * 6:
        words = (text or "").upper().split()
        excerpt = words[rng.randint(0, 1) :][: rng.choice([12, 13, 14, 200])]
        texts.append(
            f"{generate_text(len(texts), rng.randint(0, 300))} {', '.join(excerpt)}"
        )
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[19]), (None, texts[20])]
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, *items)
    )
    assert_same_rows(
        result_df.select(COMPARED_COLUMNS), list(brute_force_contamination(rows, items))
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    rows = [(1, "x " * 37 + "a b x"), (2, "x " * 39 + "a b"), (3, "a b a b x a b")]
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, (7, "A-B"))
    )
    assert collect_by_key(result_df, "doc_id", "spans", "contaminated") == {
        1: ([(37, 39)], True),
        2: ([(39, 41)], False),
        3: ([(0, 4), (5, 7)], True),
    }


def test_shared_passage_hits_scale_linearly_with_document_count(spark, monkeypatch):
    original_merge = decontamination._merge_hits
    hit_counts = []

    def count_and_merge(hits_df):
        hit_counts.append(hits_df.count())
        return original_merge(hits_df)

    monkeypatch.setattr(decontamination, "_merge_hits", count_and_merge)
    docs, items = (
        [(n, f"{prefix}{n} {generate_text(1, 40)} {prefix}{n}") for n in range(5000)]
        for prefix in "di"
    )
    result_df = find_contamination(
        documents(spark, docs), create_df(spark, ITEMS_SCHEMA, *items)
    )
    digest = hashlib.sha256(
        ",".join(sorted(map(str, range(5000)))).encode()
    ).hexdigest()
    assert_same_rows(
        result_df.select("n_hit", "n_items", "items_sha256"),
        [(40, 5000, digest)] * 5000,
    )
    # The passage has 28 windows, each with at most five seeds.
    assert hit_counts[0] <= 5000 * 28 * 5


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, *items)
    )
    assert_same_rows(
        result_df.select(COMPARED_COLUMNS), list(brute_force_contamination(rows, items))
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = (
        create_corpus_database(sample_dir).sql(plain_sql.BENCHMARK_OVERLAP).fetchall()
    )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)

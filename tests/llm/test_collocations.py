import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from redtag.llm import misra_gries, plain_sql, queries
from redtag.llm.collocations import mine_collocations, rank_collocations
from redtag.llm.phrase_counts import count_frequent_phrases
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_corpus_database,
    documents,
    lower,
    generate_text,
)
from tests.support import assert_same_rows, create_df

ROWS = [
    *(
        (n, generate_text(n, 300, "a b. c").title(), ("en", "de", None, "und")[n % 4])
        for n in range(24)
    ),
    *((100 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS * 3)),
    *[(200, "New\tYork  City; Éa éa 😀 x", "en")] * 12,
    *[(None, "la la la la\rla la", "")] * 2,
    (200, "new york times? " * 9, "en"),
    (201, "very long text " * 50_000, "en"),
]


def count_ngrams(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def brute_force_collocations(rows, min_count, max_words, top_k):
    counts = count_ngrams(rows, max_words)
    candidates = [
        (*key, count)
        for key, count in counts.items()
        if " " in key[1] and count >= min_count
    ]
    scored = []
    for lang, phrase, count in candidates:
        other_phrases = (
            (p, n)
            for other_lang, p, n in candidates
            if other_lang == lang and p != phrase
        )
        if any(f" {phrase} " in f" {p} " and 2 * n >= count for p, n in other_phrases):
            continue
        words = phrase.split(" ")
        split_counts = (
            (counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])
            for k in range(1, len(words))
        )
        left_count, right_count = min(
            split_counts, key=lambda pair: 10**6 * count * count // (pair[0] * pair[1])
        )
        score = 10**6 * count * count // (left_count * right_count)
        scored.append(
            (lang, phrase, count, left_count, right_count, counts[lang, ""], score)
        )
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *rest


@given(
    st.lists(st.lists(st.integers(0, 40), max_size=60), max_size=12), st.integers(1, 9)
)
def test_merged_summaries_retain_frequent_keys_within_capacity(streams, threshold):
    exact_counts = Counter(key for stream in streams for key in stream)
    capacity = misra_gries.required_capacity(exact_counts.total(), threshold)
    stream_counts = (
        np.unique(np.array(stream, np.uint32), return_counts=True) for stream in streams
    )
    summaries = (
        misra_gries.merge([misra_gries.Summary(*key_counts)], capacity)
        for key_counts in stream_counts
    )
    merged = misra_gries.merge(summaries, capacity)
    counters = dict(zip(merged.keys.tolist(), merged.counts))
    assert len(counters) <= capacity and merged.error < threshold
    assert all(
        0 <= count - counters.get(key, 0) <= merged.error
        for key, count in exact_counts.items()
    )
    assert {key for key in exact_counts if exact_counts[key] >= threshold} <= set(
        merged.survivors(threshold)
    )


def test_prunes_infrequent_keys():
    key_arrays = (
        np.r_[0, 1 + 99 * n : 100 + 99 * n].astype(np.uint32) for n in range(20)
    )
    summaries = (
        misra_gries.Summary(keys, np.ones(100, np.uint8)) for keys in key_arrays
    )
    assert misra_gries.merge(
        summaries, misra_gries.required_capacity(2000, 10)
    ).survivors(10) == [0]


@pytest.mark.parametrize(
    "min_count, block_bytes", [(1, 1 << 20), (4, 60_000), (300, 1 << 20)]
)
def test_frequent_phrases_are_counted_exactly(spark, min_count, block_bytes):
    expected = [(*key, n) for key, n in count_ngrams(ROWS, 3).items() if n >= min_count]
    counts_df = count_frequent_phrases(
        documents(spark, ROWS), min_count, 3, block_bytes
    )
    assert_same_rows(counts_df, expected)


@pytest.mark.parametrize("settings", [(3, 3, 2000), (2, 4, 7)])
def test_collocations_match_brute_force(spark, settings):
    expected = list(brute_force_collocations(ROWS, *settings))
    assert len(expected) > 20
    assert_same_rows(mine_collocations(documents(spark, ROWS), *settings), expected)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n = 10**14
    counts = {
        "": 9 * n,
        "x": 3 * n,
        "y": 3 * n,
        "z": 3 * n + 1,
        "x y": n,
        "y z": n,
        "x y z": n,
    }
    counts_df = create_df(
        spark, "phrase string, count long", *counts.items()
    ).selectExpr("'en' lang", "*")
    assert_same_rows(
        rank_collocations(counts_df), [("en", 1, "x y z", n, 3 * n, n, 9 * n, 333_333)]
    )


def test_input_without_rows_or_words_returns_no_phrases(spark):
    assert mine_collocations(documents(spark, [])).collect() == []
    assert (
        count_frequent_phrases(documents(spark, [(1, None), (2, "...")])).collect()
        == []
    )


def test_top_collocations_match_reference_sql(spark, sample_dir):
    expected = (
        create_corpus_database(sample_dir)
        .sql(plain_sql.TOP_COLLOCATIONS)
        .to_arrow_table()
    )
    actual = queries.top_collocations(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types and expected.num_rows > 100
    assert_same_rows(actual, expected)

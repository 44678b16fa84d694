import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redtag.llm import plain_sql, queries
from redtag.llm.hashing import HASH_BASE, rolling_hashes
from redtag.llm.substrings import remove_repeated_passages
from redtag.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_corpus_database,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key


def brute_force_substring_dedup(rows, width):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (r for r in rows if r[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else get_ngrams(text)
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for k in range(width)
        }
        kept_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        yield doc_id, len(kept_words) + len(removed_indices), len(
            removed_indices
        ), " ".join(kept_words)


@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 13))
def test_rolling_hashes_match_polynomial_hash_of_each_window(symbols, width):
    expected = [
        sum(
            symbol * HASH_BASE**power
            for power, symbol in enumerate(symbols[i : i + width][::-1])
        )
        for i in range(len(symbols) - width + 1)
    ]
    hashes = rolling_hashes(np.array(symbols, np.uint64), width).view(np.uint64)
    assert hashes.tolist() == [value % 2**64 for value in expected]


@pytest.mark.parametrize("width", [3, 13])
def test_substring_dedup_matches_brute_force(spark, width):
    rng = random.Random(1)
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(i, rng.randint(0, 30))}\n{passage[: 9 * i]} {i}"
        for i in range(1, 50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 5000,
        "la " * 14,
        generate_text(7, 60_000),
        generate_text(7, 70_000),
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**50), len(texts))
    rows = [
        *zip(ids, texts),
        (None, passage),
        (ids[20], texts[20]),
        (5, generate_text(99, 20)),
    ]
    rows += [rows[-1], (6, passage.upper())]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), width, bucket_bytes=50_000
    )
    assert_same_rows(
        deduped_df.drop("removed"), list(brute_force_substring_dedup(rows, width))
    )


def test_windows_merge_into_maximal_intervals(spark):
    rows = [(1, "a b c d x e f g"), (2, "z a b c d e f g z z b c d")]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert collect_by_key(deduped_df, "doc_id", "removed", "kept_text") == {
        1: ([], "a b c d x e f g"),
        2: ([(1, 8), (10, 13)], "z z z"),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference_sql(spark, sample_dir):
    expected = (
        create_corpus_database(sample_dir).sql(plain_sql.REPEATED_PASSAGES).fetchall()
    )
    assert any(
        0 < removed_count < word_count for _, word_count, removed_count, _ in expected
    )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_skewed_doc_id_is_spread_across_partitions(spark):
    prefix = generate_text(1, 20)
    suffix = generate_text(2, 20)
    rows = [
        (7, f"{prefix} {generate_text(seed, 15)} {suffix}") for seed in range(3, 803)
    ]
    rows += [(1, prefix), (9, suffix), (9, rows[0][1])]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = remove_repeated_passages(documents(session, rows)).drop("removed")
    actual = deduped_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in actual], list(brute_force_substring_dedup(rows, 13))
    )
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 4


def test_windows_duplicates_and_texts_are_each_shuffled_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    remove_repeated_passages(materialize(docs_df, "documents")).explain()
    assert capsys.readouterr().out.count("Exchange") == 3

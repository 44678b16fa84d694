import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from redtag.llm import queries
from redtag.llm.scoring import score_documents, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    split_words,
)
from tests.support import simulate_large_data, create_df

END = 255


def get_context_symbol_pairs(text, order):
    padded = bytes([END] * order) + lower(text).encode() + bytes([END])
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def train_reference_ppm(train_texts, order):
    """Train standard PPMC with exclusion and return a function that scores text symbol by symbol."""
    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        for context, symbol in get_context_symbol_pairs(text, order):
            for backoff in range(order + 1):
                counts_by_context[context[backoff:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            if counts := counts_by_context.get(context[backoff:]):
                total = sum(
                    n for other, n in counts.items() if other not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*pair)) for pair in get_context_symbol_pairs(text, order)
    )


def tokenize_text(text):
    return [*split_words(lower(text)), None]


def test_document_scores_match_brute_force(spark, tmp_path):
    texts = [
        *(generate_text(i, i).title() for i in range(60)),
        *EDGE_CASE_TEXTS * 4,
        generate_text(1, 20_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    rows += [(doc_id, f"Unseen Ω {doc_id} bako ki") for doc_id in range(100, 120)]

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    rows += [(next(filter(is_held_out, range(200, 300))), "Ж never trained on")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    total = counts.total()
    ppm = train_reference_ppm(train_texts, 4)

    scored = queries.document_scores(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        freqs = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((n + 0.1) / (total + 0.1 * (len(counts) + 1))) for n in freqs
        )
        assert row[1:5] == (
            is_held_out(row.doc_id),
            len(freqs),
            sum(map(bool, freqs)),
            total,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, ppm(text)), rel=1e-9
        )


def test_probabilities_sum_to_one_per_context(spark):
    trie = train_language_model(
        documents(spark, [(1, "abracadabra"), (2, "barb")]), order=2
    ).trie
    contexts = [
        int.from_bytes(context) for context in (b"ab", b"za", b"zz", b"\xff\xff")
    ]
    ngrams = [(context << 8 | symbol,) for context in contexts for symbol in range(256)]
    sums = Counter()
    for ngram, log_p in trie.log_probabilities(
        create_df(spark, "gram long", *ngrams)
    ).collect():
        sums[ngram >> 8] += 10**log_p
    assert sums == pytest.approx(dict.fromkeys(contexts, 1.0))


@pytest.mark.parametrize("order", [0, 1, 6])
def test_each_order_matches_brute_force_with_one_block_per_partition(spark, order):
    train_texts = [generate_text(seed, 30) for seed in range(20)]
    texts = [
        *train_texts,
        *(generate_text(seed, 30, "ba zo mi ür x") for seed in range(180)),
    ]
    block_bytes = sum(len(text.encode()) + 1 for text in texts) // 12 + 1
    with simulate_large_data(spark):
        model = train_language_model(
            documents(spark, list(enumerate(train_texts))), order
        )
        scored = score_documents(
            documents(spark, list(enumerate(texts))), model, 0.1, block_bytes
        )
        rows = sorted(scored.withColumn("task", F.spark_partition_id()).collect())
    expected = list(map(train_reference_ppm(train_texts, order), texts))
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert {row.task for row in rows} == set(range(12))


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(spark):
    model = train_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_documents(documents(spark, []), model).collect() == []

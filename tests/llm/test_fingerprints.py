import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from redtag.llm.fingerprints import (
    MultisetHash,
    compare_with_next,
    fingerprint_documents,
)
from redtag.llm.hashing import HASH_BASE, SECONDARY_HASH_BASE
from redtag.llm.successors import with_next_text
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, bag, collect_by_key, create_df

SCHEME = MultisetHash()


def generate_paragraphs(seeds):
    return "\n".join(generate_text(seed, 30) for seed in seeds)


def plain_fingerprint(text):
    lanes = [0] * 224
    for paragraph in filter(None, (text or "").encode().splitlines()):
        digest = hashlib.shake_128(paragraph).digest(128)
        padded = paragraph.ljust(16, b"\n")
        vector = [*struct.unpack("<32I", digest), *[0] * 192]
        for start in range(len(padded) - 15):
            low_bits, high_bits = struct.unpack_from("<QQ", padded, start)
            mixed = low_bits * HASH_BASE % 2**64
            shingle_hash = (
                (mixed ^ mixed >> 32) + high_bits
            ) * SECONDARY_HASH_BASE % 2**64 >> 32
            lane, is_positive = divmod(shingle_hash * 384 >> 32, 2)
            vector[32 + lane] += 1 if is_positive else -1
        lanes = [(lane + value) % 2**32 for lane, value in zip(lanes, vector)]
    return b"".join(lane.to_bytes(4, "little") for lane in lanes)


def test_fingerprint_is_sum_of_paragraph_vectors(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\r\n\r\na\n",
        "a\nb\na",
        generate_paragraphs(range(5000)),
    ]
    rows = [*enumerate(texts), (None, "a\nb"), (None, "a\nb")]
    expected = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    assert_same_rows(fingerprint_documents(documents(spark, rows)), expected)
    in_order, reordered, repeated = map(plain_fingerprint, texts[-4:-1])
    assert in_order == reordered != repeated
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_incremental_update_matches_full_rehash(spark):
    edits_df = create_df(
        spark,
        "old string, inserted string, deleted string, new string",
        ("a\nb\nb", "c\nd", "b", "d\nb\nc\na"),
        ("a", None, "a", ""),
        (None, "a", None, "a"),
    )
    updated = SCHEME.updated(SCHEME.of("old"), F.col("inserted"), F.col("deleted"))
    assert edits_df.select(updated == SCHEME.of("new")).collect() == [(True,)] * 3


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    rows = [
        (
            1 - n / 40,
            generate_paragraphs(range(40)),
            generate_paragraphs(range(n, n + 40)),
        )
        for n in (10, 20, 39)
    ]
    rows += [(1.0, None, ""), (0.0, "", "some")]
    pairs_df = create_df(spark, "share double, a string, b string", *rows)
    result_df = pairs_df.withColumn(
        "likeness", SCHEME.likeness(SCHEME.of("a"), SCHEME.of("b"))
    )
    similarities = collect_by_key(result_df, "share", "likeness")
    assert (similarities[0], similarities[1]) == (0, 1)
    assert all(
        similarity == pytest.approx(overlap, abs=0.15)
        for overlap, similarity in similarities.items()
    )


@pytest.mark.parametrize("words", [60, 100_000])
def test_similarity_approximates_overlap_within_single_paragraph(spark, words):
    text = generate_text(1, words)
    other_text = generate_text(2, words, "de su pa vi no ge ul or")
    offsets = {overlap: int(overlap * len(text)) for overlap in (0.0, 0.25, 0.75, 0.99)}
    rows = [
        (overlap, text, text[:offset] + other_text[offset : len(text)])
        for overlap, offset in offsets.items()
    ]
    pairs_df = create_df(spark, "share double, a string, b string", *rows)
    result_df = pairs_df.withColumn(
        "likeness", SCHEME.likeness(SCHEME.of("a"), SCHEME.of("b"))
    )
    for overlap, similarity in collect_by_key(result_df, "share", "likeness").items():
        assert similarity == pytest.approx(overlap, abs=0.15) and similarity < 1


def test_similarity_is_robust_to_repeated_lines(spark):
    line = "the same line, over and over again\n"
    other_text = generate_paragraphs(range(3000))
    rows = [
        (n, other_text, 1) if n % 2 else (n, line, n)
        for n in (40_000, 40_001, 70_000, 70_001)
    ]
    rows += [(10**6, line, 10**6), (10**6 + 1, other_text, 1)]
    docs_df = create_df(spark, "doc_id long, line string, n int", *rows).repartition(3)
    compared_df = compare_with_next(
        docs_df.selectExpr("doc_id", "repeat(line, n) AS text")
    )
    edited_text = F.expr("left(text, int(length(text) * 0.75)) || next_text")
    edited_similarity = SCHEME.of_revision(edited_text, F.col("fingerprint"))[
        "likeness"
    ]
    actual = compared_df.select("doc_id", edited_similarity, "near_next").collect()
    assert all(
        edited_score > 0.9 and next_score < 0.3
        for doc_id, edited_score, next_score in actual
        if doc_id % 2 == 0
    )


def test_successors_form_single_cycle_for_arbitrary_ids(spark):
    rows = [
        *((n - 300, f"own {n}") for n in range(600)),
        *enumerate(EDGE_CASE_TEXTS[2:], 2**62),
    ]
    rows += [*((None, f"no id {n}") for n in range(400)), (7, "tied"), (500, None)]
    rows += [rows[0]] * 300
    paired_df = with_next_text(documents(spark, rows))
    actual = paired_df.collect()
    assert_same_rows(
        [row[:2] for row in actual], [(doc_id, text or "") for doc_id, text in rows]
    )

    edges = {(row.text, row.next_text) for row in actual}
    sort_keys = {row.text: (row.doc_id is not None, row.doc_id) for row in actual}
    assert len(edges) == len({next_text for _, next_text in edges}) == len(sort_keys)
    assert (
        sum(
            sort_keys[text] != sort_keys[next_text] < sort_keys[text]
            for text, next_text in edges
        )
        == 1
    )
    null_id_df = spark.read.parquet(*paired_df.inputFiles()).filter("doc_id IS NULL")
    assert max(bag(null_id_df, F.input_file_name()).values()) < 200
    assert compare_with_next(documents(spark, [])).collect() == []

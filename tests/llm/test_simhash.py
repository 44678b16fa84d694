import random

import pytest
import xxhash
from pyspark.sql import functions as F

from redtag.llm.simhash import group_near_duplicates, find_near_duplicate_edges, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, create_df


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = split_words(lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, "Hello\t WÖRLD")])
    assert docs.select(simhash() == F.xxhash64(F.lit("hello wÖrld"))).first()[0]


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    for seed in range(1, 5):
        words = generate_text(seed, 700).split()
        for _ in range(15):
            words[rng.randrange(700)] = "edited"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-99, 2**40), len(texts)), texts))
    rows += [
        rows[10],
        (None, texts[11]),
        (None, generate_text(50, 40)),
        (rows[12][0], generate_text(51, 40)),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, brute_force_near_pairs(set(fingerprints), 2)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(value):
        ids = (
            doc_id
            for (doc_id, _), fp in zip(rows, fingerprints)
            if fp in components[value]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    actual = group_near_duplicates(documents(spark, rows), shard_size=2).drop("row_key")
    expected = [
        (i, fp, get_min_doc_id(fp), i == get_min_doc_id(fp))
        for (i, _), fp in zip(rows, fingerprints)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("radius, shard_size", [(2, 4), (3, 512)])
def test_sharding_skewed_fingerprints_preserves_connected_components(
    spark, radius, shard_size
):
    rng, fingerprints = random.Random(3), set()
    while len(fingerprints) < 600:
        base = (
            rng.choice(sorted(fingerprints))
            if len(fingerprints) % 2
            else 0xFEEDFACE << 32
        )
        bits_to_flip = rng.sample(
            range(32), rng.randint(1, 3) if len(fingerprints) % 2 else 8
        )
        fingerprints.add(base ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = sorted(map(signed, fingerprints))
    edges = find_near_duplicate_edges(
        create_df(spark, "fingerprint long", *zip(fingerprints)), radius, shard_size
    ).collect()
    expected = find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, radius)
    )
    assert 100 < len(set(expected.values())) < 500
    assert find_connected_components(fingerprints, edges) == expected


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redtag.llm import gnat, plain_sql, queries
from redtag.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpus import create_corpus_database, with_conflicting_columns
from tests.support import assert_same_rows, create_df


def embeddings(spark, rows):
    schema = "vec_id long, label int, embedding array<double>"
    return with_conflicting_columns(create_df(spark, schema, *rows).repartition(3))


def brute_force_hard_negatives(rows, anchor_step):
    valid_records = {}
    for vec_id, label, embedding in rows:
        if None in (vec_id, label, embedding) or None in embedding:
            continue
        if all(map(math.isfinite, embedding)):
            record = label, [math.floor(256 * x) for x in embedding]
            if sum(x * x for x in record[1]) < 1 << 62:
                valid_records[vec_id] = min(record, valid_records.get(vec_id, record))
    for anchor, (label, vector) in valid_records.items():
        if anchor % anchor_step:
            continue
        scores = {
            i: sum(x * y for x, y in zip(vector, v))
            for i, (_, v) in valid_records.items()
        }
        ranked = sorted(scores.keys() - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if valid_records[i][0] == label][:5]:
            positive_score = scores[positive]
            negatives = (i for i in ranked if valid_records[i][0] != label)
            hard_negatives = [
                i
                for i in negatives
                if 50 * positive_score <= 100 * scores[i] <= 95 * positive_score
            ]
            for rank, negative in enumerate(hard_negatives[:3], 1):
                yield anchor, positive, rank, negative, positive_score, scores[negative]


def search(vectors, labels, min_scores, max_scores, k, same_label, **tree_options):
    ids = np.arange(len(vectors))[::-1].copy()
    rows = gnat.LabelledVectors(ids, labels, vectors)
    radius = max(np.linalg.norm(vectors.astype(float), axis=1).max(), 1)
    tree = gnat.Tree(rows, gnat.Sphere(vectors.shape[1], radius), **tree_options)
    actual = list(
        zip(
            *(
                column.tolist()
                for column in tree.search(rows, min_scores, max_scores, k, same_label)
            )
        )
    )
    expected = []
    for query, scores in enumerate(vectors @ vectors.T):
        mask = ((labels == labels[query]) == same_label) & (ids != ids[query])
        mask &= (scores >= min_scores[query]) & (scores <= max_scores[query])
        ranked = sorted(zip(-scores[mask], ids[mask]))[:k]
        expected += [(query, match_id, -score) for score, match_id in ranked]
    assert actual == expected
    return tree.scores_computed / len(vectors) ** 2


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 999),
    st.integers(1, 4),
    st.sampled_from([1, 3, 300, 1 << 29]),
    st.booleans(),
)
def test_tree_search_matches_linear_scan(seed, num_dims, max_value, same_label):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_value, max_value + 1, (90, num_dims))
    # Use actual scores as bounds so that some vectors lie exactly on the annulus boundary.
    bounds = [(vectors * rng.permutation(vectors)).sum(axis=1) for _ in range(2)]
    min_scores, max_scores = np.sort(bounds, axis=0)
    search(
        vectors,
        rng.integers(0, 3, 90),
        min_scores,
        max_scores,
        3,
        same_label,
        arity=3,
        leaf_size=4,
    )


def test_range_pruning_skips_most_comparisons_on_clustered_data():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = 100 * (centres / np.linalg.norm(centres, axis=1)[:, None]).repeat(
        50, axis=0
    )
    vectors = (vectors + rng.normal(size=vectors.shape) * 3).astype(np.int64)
    squared_norms = (vectors**2).sum(axis=1)
    labels = rng.integers(0, 5, 2000)
    assert (
        search(
            vectors,
            labels,
            squared_norms // 2,
            squared_norms * 95 // 100,
            3,
            False,
            leaf_size=32,
        )
        < 0.25
    )


@pytest.mark.parametrize("shape", [{}, {"root_arity": 3, "shard_bytes": 3000}])
def test_triples_match_brute_force(spark, shape):
    rng = random.Random(3)

    def generate_vector():
        return [rng.gauss(0, 1) * rng.choice([0.01, 1]) for _ in range(3)]

    rows = [
        (n, n % 4, [0.5, 0.25, 0.5] if n % 3 == 0 else generate_vector())
        for n in range(-20, 280)
    ]
    edge_cases = [
        None,
        [],
        [1.0],
        [0.0] * 3,
        [1.0, None],
        [math.nan],
        [math.inf],
        [1e30],
        [1.0] * 5,
    ]
    rows += [(300 + 10 * n, 1, embedding) for n, embedding in enumerate(edge_cases)]
    rows += [
        (None, 1, generate_vector()),
        (400, None, generate_vector()),
        (410, 77, generate_vector()),
        (420, 2, [4e6] * 3),
    ]
    rows += [*rows[:30], (10, 0, generate_vector()), (11, 9, generate_vector())]
    expected = list(brute_force_hard_negatives(rows, 10))
    assert len(expected) > 300
    assert_same_rows(
        mine_hard_negatives(embeddings(spark, rows), 10, **shape), expected
    )


def test_empty_or_single_row_input_returns_no_triples(spark):
    results = [
        mine_hard_negatives(embeddings(spark, rows)) for rows in ([], [(0, 1, [])])
    ]
    assert [result.collect() for result in results] == [[], []]
    assert results[0].dtypes == results[1].dtypes


def test_training_triples_match_reference_sql(spark, sample_dir):
    expected = (
        create_corpus_database(sample_dir)
        .sql(plain_sql.TRAINING_TRIPLES)
        .to_arrow_table()
    )
    actual = queries.training_triples(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types and expected.num_rows > 100
    assert_same_rows(actual, expected)

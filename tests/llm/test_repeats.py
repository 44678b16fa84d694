from collections import Counter

from pyspark.sql import functions as F

from redtag.llm.repeats import apply_to_distinct_rows
from tests.support import assert_same_rows, create_df

SCHEMA = "doc_id long, text string"


def measure(rows):
    return rows.select("doc_id", F.length("text").alias("n_chars"), "copies")


def test_processes_distinct_rows_once_and_replicates_results_for_duplicates(spark):
    counts = Counter({(n, "x" * n): n for n in range(1, 18)})
    counts.update({(3, "another"): 1, (None, "no id"): 5, (None, None): 2, (20, ""): 1})
    seen = []

    def measure_spy(rows):
        seen.extend(rows.collect())
        return measure(rows)

    results = apply_to_distinct_rows(
        create_df(spark, SCHEMA, *counts.elements()), "doc_id", measure_spy
    )
    assert Counter(map(tuple, seen)) == Counter((*row, n) for row, n in counts.items())
    expected = [
        (doc_id, None if text is None else len(text))
        for doc_id, text in counts.elements()
    ]
    assert_same_rows(results, expected)


def test_results_for_skewed_key_are_spread_across_partitions(spark):
    rows = spark.range(90_000).selectExpr(
        "if(id < 60000, 0, id) AS doc_id", "'same' AS text"
    )
    hot_key_rows = apply_to_distinct_rows(rows, "doc_id", measure).filter("doc_id = 0")
    partition_sizes = [
        n for _, n in hot_key_rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_unique_keys_skip_shuffle_and_empty_input_returns_no_rows(spark, capsys):
    rows = create_df(spark, SCHEMA, (1, "a"), (2, "a"), (None, None))
    results = apply_to_distinct_rows(rows, "doc_id", measure)
    results.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(results, [(1, 1), (2, 1), (None, None)])
    assert apply_to_distinct_rows(rows.limit(0), "doc_id", measure).collect() == []

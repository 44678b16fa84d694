"""Avoid data skew from heavily duplicated rows, which hash partitioning sends to a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.operators.joins import broadcast_if_small, lookup
from redtag.sources.scratch import materialize


def apply_to_distinct_rows(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    salted: bool = False,
) -> DataFrame:
    """Apply ``operator`` to the distinct rows, and repeat each result as often as its row came.

    The operator gets the rows with one more column, ``copies``, and must pass that and ``key`` on.
    Repeats are sought by counting the keys, null included, and are collapsed before they cross a
    shuffle. So where all keys are unique, this costs one pass over that column and nothing else.

    If ``salted``, the operator also gets ``salt``, by which to spread the different rows of one
    key. It is a hash of the row, but 0 under a unique key, so that it compresses to nothing there.
    """
    distinct, has_duplicate_keys = _collapse(df, key, salted)
    if not has_duplicate_keys:
        return transform(distinct).drop("copies")
    results = materialize(transform(distinct), "distinct-results")
    replicated = _replicate_rows(results.filter("copies > 1"), key)
    return results.filter("copies = 1").unionByName(replicated).drop("copies")


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows with their numbers of ``copies``, found as by `once_per_distinct_row`."""
    return _collapse(df, key, salted=False)[0]


def _collapse(df: DataFrame, key: str, salted: bool) -> tuple[DataFrame, bool]:
    """The distinct rows with ``copies``, and whether any key occurs twice."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys, "shared-keys"))
    with_counts = df.withColumn("copies", F.lit(1).cast("long"))
    if salted:
        with_counts = with_counts.withColumn("salt", F.lit(0))
    if duplicate_keys.isEmpty():
        return with_counts, False

    unique_key_rows = lookup(
        with_counts, duplicate_keys, [key], "left_anti", nulls_alike=True
    )
    deduped = (
        lookup(df, duplicate_keys, [key], "left_semi", nulls_alike=True)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    if salted:
        deduped = deduped.withColumn("salt", F.hash(*df.columns))
    return unique_key_rows.unionByName(materialize(deduped, "collapsed")), True


def _replicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Replicate each row ``copies`` times, in sqrt(copies) batches spread across the cluster."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_batches_sql = "ceil(sqrt(copies))"
    return (
        df.withColumn("_lot", F.expr(f"explode(sequence(1L, {num_batches_sql}))"))
        .repartition(num_partitions, key, "_lot")
        .withColumn(
            "_copy", F.expr(f"explode(sequence(_lot, copies, {num_batches_sql}))")
        )
        .drop("_lot", "_copy")
    )

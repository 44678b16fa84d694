"""Pair each document with the next one in id order, shuffling the texts only once."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.llm.columns import null_to_empty
from redtag.llm.repeats import apply_to_distinct_rows

_RANGES_PER_TASK = 16


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` for each row.

    Documents are ordered by id, nulls first, and the last document wraps around to the first.

    Null text is treated as empty. Duplicate rows count as one document and get the same result.
    Different texts with the same id are ordered by hash. Other columns are ignored. Empty input
    yields an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), null_to_empty().alias("text")
    )
    return apply_to_distinct_rows(texts, "doc_id", _pair_up, salted=True)


def _pair_up(texts: DataFrame) -> DataFrame:
    """Compute ``next_text`` by range, copying each range's first row into the previous range."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = texts.withColumn("place", F.array("doc_id", "salt"))
    bounds = _sample_range_bounds(keyed, _RANGES_PER_TASK * num_partitions)
    bounds_col = F.from_json(F.lit(json.dumps(bounds)), "array<array<long>>")

    def binary_search_step(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_col, idx + step) <= F.col("place"), idx + step
        ).otherwise(idx)

    step_sizes = F.lit(
        [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    )
    is_first = F.get(bounds_col, "home") == F.col("place")
    range_window = Window.partitionBy("range").orderBy("visiting", "place", "text")
    return (
        keyed.withColumn("home", F.aggregate(step_sizes, F.lit(0), binary_search_step))
        .withColumn(
            "visiting", F.explode(F.when(is_first, F.lit([0, 1])).otherwise(F.lit([0])))
        )
        .withColumn("range", F.expr(f"pmod(home - visiting, {max(len(bounds), 1)})"))
        .repartition(num_partitions, "range")
        .withColumn("next_text", F.lead("text").over(range_window))
        .filter("visiting = 0")
        .select("doc_id", "text", "next_text", "copies")
    )


def _sample_range_bounds(df: DataFrame, num_ranges: int) -> list[list[int | None]]:
    """Return sorted lower bounds: the minimum sort key and up to ``num_ranges`` sampled keys."""
    sort_keys = df.select("place")
    sample = sort_keys.orderBy(F.xxhash64("place")).limit(num_ranges)
    bounds = sample.union(sort_keys.orderBy("place").limit(1))
    return bounds.agg(F.sort_array(F.collect_set("place"))).first()[0]

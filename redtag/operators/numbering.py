"""Gapless row numbers within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.operators.joins import lookup
from redtag.sources.scratch import work_table


def number_rows(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str | Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, sorted by ``order``.

    Columns given by name sort ascending with nulls last. Ties are numbered in arbitrary order.

    A window would sort each group in a single task. Instead, rows are range-partitioned into
    evenly sized blocks, and the window runs over one summary row per group and block to compute
    each block's offset.

    ``totals`` maps additional column names to expressions summed over the row's whole group.
    """
    totals = totals or {}
    blocks = _sort_into_blocks(rows, (*group_keys, *order), rows.columns)
    window = Window.partitionBy(*group_keys)
    block_stats = blocks.groupBy(*group_keys, "_block").agg(
        F.count("*").alias("_rows"),
        F.max("_seq").alias("_last_seq"),
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
    )
    offsets = block_stats.select(
        *group_keys,
        "_block",
        (F.sum("_rows").over(window.orderBy("_block")) - F.col("_last_seq")).alias(
            "_offset"
        ),
        *(F.sum(name).over(window).alias(name) for name in totals),
    )
    joined = lookup(blocks, offsets, (*group_keys, "_block"), "inner", nulls_alike=True)
    return joined.withColumn("row_no", F.expr("_seq + _offset")).drop(
        "_block", "_seq", "_offset"
    )


def number_all_rows(
    rows: DataFrame, order: Sequence[str | Column], keep: str
) -> DataFrame:
    """Like `number_rows` for a single group, but avoids a join to preserve the sorted partitions.

    Only the ``keep`` column is materialized and returned with ``row_no``. Collects one row per
    shuffle partition to the driver.
    """
    blocks = _sort_into_blocks(rows, order, [keep])
    block_stats = sorted(
        blocks.groupBy("_block").agg(F.count("*"), F.max("_seq")).collect()
    )
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 1)
    total = 0
    for block_id, count, last_seq in block_stats:
        total += count
        offsets[block_id] = total - last_seq
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    numbered = blocks.withColumn(
        "row_no", F.expr(f"_seq + array({offsets_sql})[_block]")
    )
    return numbered.drop("_block", "_seq")


def number_few_rows(
    rows: DataFrame, order: Sequence[str | Column], keep: str
) -> DataFrame:
    """Like `number_all_rows`, for inputs whose row count is known to fit in a single task."""
    ordered = rows.repartition(1).sortWithinPartitions(*_sort_keys(order))
    return ordered.select(keep).withColumn(
        "row_no", F.monotonically_increasing_id() + 1
    )


def _sort_keys(order: Sequence[str | Column]) -> list[Column]:
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order]


def _sort_into_blocks(
    rows: DataFrame, order: Sequence[str | Column], keep: list[str]
) -> DataFrame:
    sort_keys = _sort_keys(order)
    # Break ties by source partition ID to avoid skew when many rows have the same sort key.
    blocks = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_block": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}
        )
        .select(*keep, "_block", "_seq")
    )
    return work_table(blocks, "sorted")

"""Expand row counts back into duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 100_000


def explode_copies(
    row_counts: DataFrame, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given by its ``copies`` column.

    Large counts are exploded in chunks. The chunks are repartitioned with an explicit partition
    count, because Spark would otherwise coalesce them into one task based on their pre-explode size.
    """
    num_partitions = int(
        row_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    overflow_chunks = (
        row_counts.filter(f"copies > {chunk_size}")
        .withColumn(
            "first",
            F.expr(f"explode(sequence({1 + chunk_size}L, copies, {chunk_size}L))"),
        )
        .repartition(num_partitions, *row_counts.columns, "first")
    )
    copy_indices = F.expr(f"sequence(first, least(copies, first + {chunk_size - 1}))")
    return (
        row_counts.filter("copies > 0")
        .withColumn("first", F.lit(1))
        .unionByName(overflow_chunks)
        .withColumn("copy", F.explode(copy_indices))
        .drop("copies", "first", "copy")
    )

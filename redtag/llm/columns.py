"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def row_key() -> Column:
    """Build a non-null composite key from ``doc_id`` and a hash of the text.

    It distinguishes documents even when ids are null or duplicated. Duplicate rows share a key.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold by CRC32; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside lambdas, Spark would otherwise recompute the expression at every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with the associative function ``combine``.

    Doubling the stride on each pass takes O(n log n), whereas appending to an array takes O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)

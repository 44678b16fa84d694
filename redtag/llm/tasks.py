"""Helpers for running small Python functions on size-bounded text batches in Spark tasks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_SHARED_BYTES = 256 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class _Pickled:
    """Wrapper that cloudpickles a value with its classes and unpickles to the original value."""

    def __init__(self, value: Any):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model whose size is fixed by its parameters, enforcing ``MAX_SHARED_BYTES``."""
    pickled = _Pickled(value)
    if len(pickled.payload) > MAX_SHARED_BYTES:
        raise ValueError(
            f"{len(pickled.payload)} bytes are too many to send to every executor"
        )
    return spark.sparkContext.broadcast(pickled)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def apply_scalar_udf(
    func: Callable[..., Any], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` row by row as an Arrow UDF, returning a column of DDL type ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        rows = zip(*((value.as_py() for value in array) for array in arrays))
        return pa.array([func(*row) for row in rows], arrow_type)

    return F.arrow_udf(apply, spark_type)(*columns)


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``target_bytes`` plus one text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (lengths.cumsum() - lengths) // target_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def choose_num_blocks(texts: DataFrame, block_bytes: int, min_bytes: int = 0) -> int:
    """Choose a block count that limits each block to about ``block_bytes`` of text.

    For parallelism, the count is at least the number of shuffle partitions, unless that would make
    blocks smaller than about ``min_bytes``.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parallelism = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if min_bytes:
        parallelism = min(parallelism, total_bytes // min_bytes + 1)
    return max(parallelism, math.ceil(total_bytes / block_bytes))

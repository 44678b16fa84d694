"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021. Only the
length histogram is collected to the driver, so planning cost is independent of corpus size.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redtag.llm.tokens import tokenize_into_pieces, widen_to_uint32
from redtag.sources.scratch import materialize

_MAX_BROADCAST_PLACEMENTS = 1 << 19


class Placement(NamedTuple):
    """One slot of a packing pattern, repeated in ``copies`` consecutive sequences.

    The slot is filled from consecutively ranked pieces, each contributing ``taken`` tokens starting
    at token index ``skipped``.
    """

    length: int
    first_rank: int
    copies: int
    skipped: int
    taken: int
    first_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` (contiguous from 0) and ``offset`` (in
    the sequence, contiguous from 0). Other input columns are ignored.

    Null or empty text produces only ``end_id``. Long texts fill whole sequences, and the remainder
    is packed. Pieces of equal length are assigned by a hash of their id, so the result doesn't
    depend on partitioning. Duplicate rows and rows with a null id are packed like any other. Empty
    input produces empty output.
    """
    pieces = materialize(
        tokenize_into_pieces(docs, tokenizer_file, capacity, end_id), "pieces"
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = plan_packs(histogram, capacity, max_padding)
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    placements_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist([placement._asdict() for placement in placements], schema)
    )
    if len(placements) <= _MAX_BROADCAST_PLACEMENTS:
        placements_df = F.broadcast(placements_df)
    return (
        _rank_within_length(pieces, histogram, capacity)
        .join(placements_df, "length")
        .filter("rank >= first_rank AND rank < first_rank + copies")
        .withColumn("width", F.expr("length(ids) div length"))
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            "substring(ids, int(skipped * width) + 1, int(taken * width)) AS ids",
            "first_sequence + rank - first_rank AS sequence_id",
            "offset",
        )
        .withColumn("ids", widen_to_uint32(F.col("ids"), F.col("length")))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group `pack_documents` output by sequence into unpadded ``ids`` and piece ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (sofar, ids) -> concat(sofar, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )


def plan_packs(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Placement]:
    """Assign pieces, longest first, to the shortest packs, or to new packs if they don't fit.

    Packs with the same pattern are tracked as a single entry with a count. New packs are opened
    only while the padding fraction stays within ``max_padding``. After that, a piece that doesn't
    fit is split to fill the shortest pack, and the remainder is requeued.
    """
    num_tokens = sum(length * count for length, count in histogram.items())
    max_packs = max(
        -(-num_tokens // capacity), int(num_tokens / (capacity * (1 - max_padding)))
    )
    pending = sorted((-length, length, 0, count) for length, count in histogram.items())
    patterns: list[tuple[int, int, int]] = []
    placements, total_packs = [], 0
    while pending:
        negative_size, length, rank, count = heapq.heappop(pending)
        size = -negative_size
        if total_packs < max_packs and (
            not patterns or patterns[0][0] + size > capacity
        ):
            offset = 0
            sequence_id = total_packs
            num_packs = min(count, max_packs - total_packs)
            total_packs += num_packs
        else:
            offset, sequence_id, num_packs = heapq.heappop(patterns)
        copies = min(count, num_packs)
        taken = min(size, capacity - offset)
        placements.append(
            Placement(length, rank, copies, length - size, taken, sequence_id, offset)
        )
        if offset + taken < capacity:
            heapq.heappush(patterns, (offset + taken, sequence_id, copies))
        if copies < num_packs:
            heapq.heappush(patterns, (offset, sequence_id + copies, num_packs - copies))
        if copies < count:
            heapq.heappush(pending, (-size, length, rank + copies, count - copies))
        if taken < size:
            heapq.heappush(pending, (taken - size, length, rank, copies))
    return placements


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    The n pieces of each length are ranked in sqrt(n) hash buckets of about sqrt(n) pieces each.
    """
    counts = ", ".join(f"{histogram.get(length, 1)}L" for length in range(capacity + 1))
    bucket_expr = (
        f"pmod(xxhash64(doc_id, start), ceil(sqrt(array({counts})[int(length)])))"
    )
    bucketed = pieces.withColumn("lot", F.expr(bucket_expr))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_ends = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", running_count.alias("lot_end"))
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "doc_id", "start", "ids"
    )
    return (
        bucketed.withColumn("in_lot", F.row_number().over(bucket_window))
        .join(bucket_ends, ["length", "lot"])
        .withColumn("rank", F.expr("lot_end - in_lot"))
    )

"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redtag.llm.columns import to_utf8
from redtag.llm.hashing import SECONDARY_HASH_BASE, rolling_hashes, hash_words
from redtag.llm.repeats import apply_to_distinct_rows
from redtag.llm.tasks import choose_num_blocks, lengths_to_offsets, slices

_SLICE_BYTES = 2 << 20
_REMOVAL_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_text binary, copies long"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 12 << 20
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal word intervals, end
    exclusive) and ``kept_text`` (the remaining words, joined by spaces). Other input columns are
    ignored.

    Null or empty text has no words, and long texts are not truncated. Passages repeated only within
    one document are kept. Rows with the same id are not deduplicated against each other, and rows
    with a null id take no part in deduplication. Empty input yields an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8().alias("text")
    )
    deduplicate = partial(_deduplicate_passages, window, bucket_bytes)
    return apply_to_distinct_rows(texts, "doc_id", deduplicate, salted=True)


def _deduplicate_passages(
    window: int, bucket_bytes: int, texts: DataFrame
) -> DataFrame:
    # Join on a struct: with two separate join keys, Spark would optimize away a constant salt and
    # then reshuffle the duplicates.
    join_key = F.struct("doc_id", "salt")
    duplicate_hashes = (
        _find_repeated_windows(texts.filter("doc_id IS NOT NULL"), window, bucket_bytes)
        .groupBy(join_key.alias("owner"))
        .agg(F.collect_list("hash").alias("hashes"))
    )
    return (
        texts.join(duplicate_hashes, join_key == F.col("owner"), "left")
        .select("doc_id", "text", "copies", "hashes")
        .mapInArrow(partial(_remove_spans, window), _REMOVAL_SCHEMA)
        .withColumn("kept_text", F.col("kept_text").cast("string"))
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``salt`` and ``hash`` for windows that also occur under a smaller id.

    Windows are shuffled as arrays, one row per bucket and text slice, and each bucket covers about
    ``bucket_bytes`` of text. A second hash selects the bucket, so a false match requires both
    hashes to collide: one window in 10**13, regardless of corpus size.
    """
    buckets = choose_num_blocks(texts, bucket_bytes)
    bucketed_windows = texts.mapInArrow(
        partial(_bucket_windows, window, buckets),
        "bucket int, hash array<long>, doc_id array<long>, salt array<int>",
    )
    return (
        bucketed_windows.repartitionById(buckets, "bucket")
        .select("bucket", F.inline(F.arrays_zip("hash", "doc_id", "salt")))
        .withColumn(
            "first_id", F.min("doc_id").over(Window.partitionBy("hash", "bucket"))
        )
        .filter("bucket < 0 OR doc_id > first_id")
        .select("doc_id", "salt", "hash")
    )


def _bucket_windows(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each slice's windows to buckets, detecting duplicates within the slice map-side.

    Only the slice's first document containing a window goes to that window's hash bucket. Later
    documents are known duplicates and are bucketed by document, so a very common passage causes no
    skew. They are flagged with a negative bucket id, which indexes from the last bucket.
    """
    for batch in slices(batches, _SLICE_BYTES):
        batch = batch.sort_by("doc_id")
        hashed_docs = [hash_words(text.split()) for text in batch["text"].to_pylist()]
        word_hashes = np.concatenate(hashed_docs)
        hashes = rolling_hashes(word_hashes, window)
        row_indices = np.repeat(
            np.arange(len(batch)), [len(doc) for doc in hashed_docs]
        )
        starts = np.flatnonzero(row_indices[: len(hashes)] == row_indices[window - 1 :])
        if not len(starts):
            continue
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        hashes = hashes[starts]
        doc_ids = batch["doc_id"].to_numpy()[row_indices[starts]]
        salts = batch["salt"].to_numpy()[row_indices[starts]]
        is_first = np.r_[True, hashes[1:] != hashes[:-1]]
        is_duplicate = doc_ids > doc_ids[is_first][is_first.cumsum() - 1]
        secondary_hashes = (
            rolling_hashes(word_hashes, window, SECONDARY_HASH_BASE)[starts] >> 24
        )
        id_hashes = (doc_ids + salts) * 0x2545F4914F6CDD1D >> 24
        bucket_ids = np.where(
            is_duplicate, id_hashes % buckets - buckets, secondary_hashes % buckets
        )

        selected = np.flatnonzero(
            is_first | (np.diff(row_indices[starts], prepend=-1) != 0)
        )
        selected = selected[
            np.argsort(bucket_ids[selected] * len(word_hashes) + starts[selected])
        ]
        unique_bucket_ids, counts = np.unique(bucket_ids[selected], return_counts=True)
        offsets = pa.array(lengths_to_offsets(counts), pa.int32())
        yield pa.record_batch(
            {
                "bucket": pa.array(unique_bucket_ids, pa.int32()),
                "hash": pa.ListArray.from_arrays(offsets, hashes[selected]),
                "doc_id": pa.ListArray.from_arrays(offsets, doc_ids[selected]),
                "salt": pa.ListArray.from_arrays(offsets, salts[selected]),
            }
        )


def _removal_intervals(
    words: list[bytes], duplicate_hashes: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the word intervals of duplicate windows, merging overlapping or adjacent ones."""
    starts = np.flatnonzero(
        np.isin(rolling_hashes(hash_words(words), window), duplicate_hashes)
    )
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs if len(run)]


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    interval_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    for batch in slices(batches, _SLICE_BYTES):
        rows = []
        for text, duplicate_hashes in zip(batch["text"].to_pylist(), batch["hashes"]):
            words = text.split()
            removed = []
            kept_words = []
            position = 0
            if duplicate_hashes.is_valid:
                removed = _removal_intervals(
                    words, duplicate_hashes.values.to_numpy(), window
                )
            for start, end in [*removed, (len(words), len(words))]:
                kept_words += words[position:start]
                position = end
            rows.append(
                (
                    len(words),
                    len(words) - len(kept_words),
                    removed,
                    b" ".join(kept_words),
                )
            )
        n_words, n_removed, removed, kept_text = zip(*rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "removed": pa.array(removed, pa.list_(interval_type)),
                "kept_text": pa.array(kept_text, pa.binary()),
                "copies": batch["copies"],
            }
        )

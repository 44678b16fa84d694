"""Read input files as a stream and merge each micro-batch into stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from redtag.session import configure_session
from redtag.sources import schemas
from redtag.sources.store import Draft, TableStore

MergeBatch = Callable[[Draft, DataFrame], None]


def read_file_stream(
    spark: SparkSession,
    table: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the table's declared schema."""
    reader = configure_session(spark).readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(folder), recursiveFileLookup=True)


def merge_batch_once(
    store: TableStore,
    name: str,
    merge_fn: MergeBatch,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Merge a micro-batch idempotently, skipping replays of batches that were already merged.

    The batch ID is committed atomically with the tables, so they stay consistent across restarts.
    """
    if batch_id <= store.current().batches.get(name, -1):
        return
    with store.publish(name) as draft:
        merge_fn(draft, batch_df)
        draft.batches[name] = batch_id


def start_merge_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    merge_fn: MergeBatch,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that merges a micro-batch every ``interval``.

    Without an interval, the query processes all available data and stops. Its checkpoint is kept
    in the store's folder, so a restart resumes where it left off.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{store.root}/_streams/{name}"
        )
        .foreachBatch(
            lambda df, batch_id: merge_batch_once(store, name, merge_fn, df, batch_id)
        )
        .trigger(**trigger)
        .start()
    )

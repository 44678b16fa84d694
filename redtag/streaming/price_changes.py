"""Streaming jobs that track price changes made outside the planner."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from redtag.functions.conditions import IS_MARKDOWN, all_present
from redtag.keys import PRODUCT_GROUP_KEYS
from redtag.operators.markdowns import RECENT_WINDOW, with_products
from redtag.session import run_in_parallel
from redtag.sources.store import Draft, TableStore
from redtag.streaming.runner import start_merge_stream
from redtag.streaming.tables import DEFAULT_BUCKETS, UpsertTable, WeeklyTable

_LATEST = "latest_markdowns"
_UPCOMING = "upcoming_markdowns"
_LAST_BATCH = "last_batch_markdowns"
_LINE_KEY = ("bow_date", "store", "price_susp_detail_id", "active_date")
_LINES_TABLE = WeeklyTable("markdown_lines", "bow_date")
_COUNTS_TABLE = WeeklyTable("weekly_markdown_counts", "bow_date")


def _get_latest_markdowns(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PRODUCT_GROUP_KEYS).agg(
        F.max("active_date").alias("active_date")
    )


def track_latest_markdowns(
    price_changes: DataFrame,
    skus: DataFrame,
    store_groups: DataFrame,
    store: TableStore,
    today: date,
    interval: str | None = None,
    num_buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start a stream that upserts the latest markdown per product and cluster group.

    Markdowns dated after ``today`` are staged in a separate table until they take effect.
    """
    skus_with_colour = skus.filter("colour IS NOT NULL")
    latest_table = UpsertTable(
        _LATEST, PRODUCT_GROUP_KEYS, _get_latest_markdowns, num_buckets
    )
    is_upcoming = F.col("active_date") > today

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        dates = (
            batch_df.join(store_groups, "store")
            .groupBy(
                "sku", "cluster_group_id", F.when(is_upcoming, F.col("active_date"))
            )
            .agg(F.max("active_date").alias("active_date"))
        )
        dates = with_products(dates, skus_with_colour).select(
            *PRODUCT_GROUP_KEYS, "active_date"
        )
        if draft.has(_UPCOMING):
            dates = dates.unionByName(draft.read(_UPCOMING))
        dates = draft.replace(_LAST_BATCH, dates)
        run_in_parallel(
            draft.spark,
            lambda: latest_table.upsert(draft, dates.filter(~is_upcoming)),
            lambda: draft.replace(_UPCOMING, dates.filter(is_upcoming).distinct()),
        )

    lines = price_changes.filter(f"{IS_MARKDOWN} AND active_date IS NOT NULL")
    lines = lines.select("sku", "store", "active_date")
    return start_merge_stream(lines, store, _LATEST, merge_batch, interval)


def latest_markdowns(store: TableStore, today: date) -> DataFrame:
    """Return last_active_date per product and cluster group, with pcms_mkdn 'Y' if it is recent.

    ``today`` must not be earlier than the date last passed to the stream. If it is later,
    markdowns that have taken effect since that date are included.
    """
    version = store.current()
    latest_df = version.read(_LATEST)
    effective_df = version.read(_UPCOMING).filter(F.col("active_date") <= today)
    if not effective_df.isEmpty():
        latest_df = _get_latest_markdowns(latest_df.unionByName(effective_df))
    is_recent = F.col("active_date") >= today - RECENT_WINDOW
    flagged_df = latest_df.withColumn(
        "pcms_mkdn", F.when(is_recent, "Y").otherwise("N")
    )
    return flagged_df.withColumnRenamed("active_date", "last_active_date")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_LINE_KEY).agg(F.min("entered_at").alias("entered_at"))


def count_weekly_markdowns(
    price_changes: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains total and late markdown line counts per store and week.

    Lines are deduplicated across batches. Each batch recomputes only the weeks it has lines for.
    """

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        affected_weeks = _LINES_TABLE.append(draft, _deduplicate_lines(batch_df))
        counts = (
            _deduplicate_lines(_LINES_TABLE.read(draft, affected_weeks))
            .groupBy("bow_date", "store")
            .agg(
                F.expr("count(*) AS line_cnt"),
                F.expr("count_if(date(entered_at) > active_date) AS late_cnt"),
            )
        )
        _COUNTS_TABLE.replace_weeks(draft, affected_weeks, counts)

    lines = (
        price_changes.filter(
            f"{IS_MARKDOWN} AND {all_present(('store', 'active_date'))}"
        )
        .withColumn(
            "bow_date", F.expr("date_sub(active_date, dayofweek(active_date) - 1)")
        )
        .select(*_LINE_KEY, "entered_at")
    )
    return start_merge_stream(lines, store, _COUNTS_TABLE.name, merge_batch, interval)


def weekly_markdown_counts(store: TableStore) -> DataFrame:
    """Return the stored markdown counts by week start date (Sunday) and store."""
    return _COUNTS_TABLE.read(store.current())

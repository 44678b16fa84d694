"""Streaming tables that are updated incrementally from the weekly snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from redtag.functions.conditions import all_present
from redtag.keys import GEO_PROD, PAIR_KEYS
from redtag.operators.holds import WEEK, find_score_drops, status_score
from redtag.operators.joins import lookup
from redtag.operators.layout import repartition_for_grouping
from redtag.sources import schemas
from redtag.sources.store import Draft, TableStore
from redtag.streaming.runner import start_merge_stream
from redtag.streaming.tables import DEFAULT_BUCKETS, UpsertTable, WeeklyTable

# Order matters: these columns form the sort key that selects a pair's latest state.
_STATE_COLUMNS = ("snapshot_dt", "last_received", "unit_retail", "status")

# Above this threshold, late rows are too large to broadcast, and sorting two weeks of data to join
# them costs more than a full comparison.
_FEW_LATE_ROWS = 100_000


def _get_latest_states(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*GEO_PROD)
        .agg(
            F.max(F.struct(*_STATE_COLUMNS)).alias("state"),
            F.min("first_seen_dt").alias("first_seen_dt"),
        )
        .select(*GEO_PROD, "state.*", "first_seen_dt")
    )


_LAST_KNOWN_TABLE_NAME = "last_known_pairs"
_SCORES_TABLE = WeeklyTable("status_scores", "snapshot_dt")
_FINDINGS_TABLE = WeeklyTable("status_regressions", "snapshot_dt")


def track_last_known_pairs(
    snapshots: DataFrame,
    store: TableStore,
    interval: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start a stream that upserts each pair's latest state. Late rows never overwrite newer ones."""
    states_df = snapshots.filter(all_present(GEO_PROD)).selectExpr(
        *GEO_PROD, *_STATE_COLUMNS, "snapshot_dt AS first_seen_dt"
    )
    table = UpsertTable(_LAST_KNOWN_TABLE_NAME, GEO_PROD, _get_latest_states, buckets)
    return start_merge_stream(
        states_df, store, _LAST_KNOWN_TABLE_NAME, table.upsert, interval
    )


def last_known_pairs(store: TableStore) -> DataFrame:
    """Return one row per pair ever seen, with its latest state and first-seen date."""
    return store.read(_LAST_KNOWN_TABLE_NAME).select(
        *GEO_PROD,
        "snapshot_dt",
        "status",
        "unit_retail",
        "last_received",
        "first_seen_dt",
    )


def _merge_scores(draft: Draft, batch: DataFrame) -> None:
    existing_weeks = _SCORES_TABLE.weeks(draft)
    batch_weeks = _SCORES_TABLE.append(draft, batch)
    all_weeks = existing_weeks | batch_weeks
    lag = WEEK.days
    affected_days = sorted(
        day
        for day in all_weeks
        if day - lag in all_weeks and batch_weeks & {day, day - lag}
    )

    def compute_regressions(day: int) -> DataFrame:
        compared_weeks = {day - lag, day}
        snapshot_date = F.date_from_unix_date(F.lit(day))
        scores_df = _SCORES_TABLE.read(draft, compared_weeks).filter("score > 0")
        late_df = batch.filter(F.unix_date("snapshot_dt").isin(compared_weeks))
        if not compared_weeks <= existing_weeks or late_df.count() > _FEW_LATE_ROWS:
            return find_score_drops(
                repartition_for_grouping(scores_df, PAIR_KEYS), snapshot_date
            )
        late_keys_df = late_df.select(*PAIR_KEYS).distinct()
        unchanged_df = lookup(
            _FINDINGS_TABLE.read(draft, [day]),
            late_keys_df,
            PAIR_KEYS,
            "anti",
            nulls_alike=True,
        )
        return unchanged_df.unionByName(
            find_score_drops(
                lookup(scores_df, late_keys_df, PAIR_KEYS, "semi", nulls_alike=True),
                snapshot_date,
            )
        )

    if not draft.has(_FINDINGS_TABLE.name):
        draft.clear(_FINDINGS_TABLE.name, schemas.STATUS_REGRESSIONS)
    if affected_days:
        _FINDINGS_TABLE.replace_weeks(
            draft,
            affected_days,
            reduce(DataFrame.unionByName, map(compute_regressions, affected_days)),
        )


def track_status_regressions(
    snapshots: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that incrementally updates each week's status regressions.

    Consecutive weeks are compared in full when both first have data. Later batches recompute only
    the pairs they contain, which also retracts regressions invalidated by late rows. If a batch
    exceeds the late-row threshold, the affected weeks are compared in full again.
    """
    scores_df = snapshots.withColumnRenamed("loc", "store").select(
        "snapshot_dt", *PAIR_KEYS, status_score().alias("score")
    )
    return start_merge_stream(
        scores_df, store, _FINDINGS_TABLE.name, _merge_scores, interval
    )


def read_status_regressions(store: TableStore) -> DataFrame:
    """Read the stored status regressions for all weeks."""
    return _FINDINGS_TABLE.read(store.current())

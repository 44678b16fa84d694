"""Streaming tests that write input files one at a time and restart the query for each file."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from redtag.errors import StateError
from redtag.sources.store import TableStore
from redtag.streaming import price_changes, snapshots
from redtag.streaming.runner import (
    merge_batch_once,
    read_file_stream,
    start_merge_stream,
)
from redtag.streaming.tables import UpsertTable, WeeklyTable
from tests.support import (
    RUN_DATE,
    bag,
    collect_by_key,
    run_date_plus,
    create_df,
    write_table,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def deliver(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"

    def write_and_process(start_query, table_name, *rows):
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
        )
        start_query(
            read_file_stream(spark, table_name, str(input_dir)), store
        ).awaitTermination()

    return write_and_process


def make_snapshot_row(prod_id, snapshot_dt, status, **extra_fields):
    return {
        "geo_id": 1,
        "prod_id": prod_id,
        "snapshot_dt": snapshot_dt,
        "status": status,
    } | extra_fields


def test_latest_markdowns_ignore_arrival_order_and_defer_future_dates(
    spark, store, deliver
):
    skus_df = create_df(
        spark, "item long, style long, colour long", (11, 1, 1), (12, 1, 2), (13, 1)
    )
    groups_df = create_df(spark, "store long, cluster_group_id int", (1, 1))

    def start_query(stream_df, store):
        return price_changes.track_latest_markdowns(
            stream_df, skus_df, groups_df, store, RUN_DATE
        )

    def get_latest_by_colour(as_of_date):
        markdowns_df = price_changes.latest_markdowns(store, as_of_date)
        return collect_by_key(markdowns_df, "colour", "last_active_date", "pcms_mkdn")

    recent = (1, "D", run_date_plus(-7), 1, 11, 1, "K")
    future = (2, "D", run_date_plus(3), 2, 12, 1, "K")
    deliver(start_query, "price_changes", recent, future)
    deliver(
        start_query,
        "price_changes",
        (3, "D", run_date_plus(-8), 3, 1, 1, "K"),
        (4, "X", RUN_DATE, 4, 1, 1, "K"),
    )
    stored_dates = collect_by_key(
        store.read("latest_markdowns"), "colour", "active_date"
    )
    assert stored_dates == {1: run_date_plus(-7), 2: run_date_plus(-8)}
    assert get_latest_by_colour(RUN_DATE) == {
        1: (run_date_plus(-7), "Y"),
        2: (run_date_plus(-8), "N"),
    }
    assert get_latest_by_colour(run_date_plus(7)) == {
        1: (run_date_plus(-7), "N"),
        2: (run_date_plus(3), "Y"),
    }


def test_resent_lines_are_deduplicated_and_earlier_entry_corrects_late_count(
    store, deliver
):
    start_query = price_changes.count_weekly_markdowns

    def make_price_change_row(change_id, active_date, entered_at):
        return (change_id, "D", active_date, change_id, 11, 1, "K", entered_at)

    deliver(start_query, "price_changes", (9, "X", RUN_DATE, 9, 11, 1, "K"))
    assert price_changes.weekly_markdown_counts(store).isEmpty()
    late_ts = datetime(2001, 6, 5)
    rows = (
        make_price_change_row(1, RUN_DATE, late_ts),
        make_price_change_row(2, run_date_plus(-1), None),
        make_price_change_row(3, run_date_plus(-2), late_ts),
    )
    deliver(start_query, "price_changes", *rows)
    assert bag(price_changes.weekly_markdown_counts(store)) == bag(
        [(run_date_plus(-1), 1, 2, 1), (run_date_plus(-8), 1, 1, 1)]
    )
    deliver(
        start_query,
        "price_changes",
        make_price_change_row(1, RUN_DATE, datetime(2001, 6, 4, 23, 59)),
    )
    assert bag(price_changes.weekly_markdown_counts(store)) == bag(
        [(run_date_plus(-1), 1, 2, 0), (run_date_plus(-8), 1, 1, 1)]
    )


def test_late_rows_add_and_retract_status_regressions(store, deliver):
    def ingest_and_get_regressions(*rows):
        deliver(
            snapshots.track_status_regressions,
            "geo_prod",
            *(make_snapshot_row(*r) for r in rows),
        )
        return bag(snapshots.read_status_regressions(store), "snapshot_dt", "prod_id")

    assert ingest_and_get_regressions((1, run_date_plus(-7), "ACTIVE")) == bag([])
    assert ingest_and_get_regressions((2, RUN_DATE, "INACTIVE")) == bag([(RUN_DATE, 1)])
    assert ingest_and_get_regressions((1, run_date_plus(-14), "CLEARANCE")) == bag(
        [(run_date_plus(-7), 1), (RUN_DATE, 1)]
    )
    assert ingest_and_get_regressions((1, RUN_DATE, "ACTIVE")) == bag(
        [(run_date_plus(-7), 1)]
    )


def test_older_row_only_updates_first_seen_date(store, deliver):
    start_query = snapshots.track_last_known_pairs
    deliver(
        start_query,
        "geo_prod",
        make_snapshot_row(1, RUN_DATE, "CLEARANCE"),
        make_snapshot_row(None, RUN_DATE, "ACTIVE"),
    )
    deliver(
        start_query,
        "geo_prod",
        make_snapshot_row(1, run_date_plus(-7), "PENDING"),
        make_snapshot_row(2, run_date_plus(-7), None),
    )
    deliver(
        start_query,
        "geo_prod",
        make_snapshot_row(1, RUN_DATE, "ACTIVE", unit_retail=Decimal(1)),
    )
    assert bag(snapshots.last_known_pairs(store)) == bag(
        [
            (1, 1, RUN_DATE, "ACTIVE", 1, None, run_date_plus(-7)),
            (1, 2, run_date_plus(-7), None, None, None, run_date_plus(-7)),
        ]
    )


def test_upsert_keeps_one_row_per_key_after_each_batch(spark, store):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def merge_batch(batch_id, num_rows, num_buckets=4):
        batch_df = spark.range(num_rows).selectExpr("id", "1L AS n")
        table = UpsertTable("totals", ["id"], sum_by_id, num_buckets)
        merge_batch_once(store, "totals", table.upsert, batch_df, batch_id)
        totals = collect_by_key(store.read("totals"), "id", "n")
        return [totals[key] for key in range(3)], set(
            store.current().parts("totals").values()
        )

    first = merge_batch(0, 10_000)
    second = merge_batch(1, 1)
    replayed = merge_batch(1, 1)
    third = merge_batch(2, 2)
    assert (first[0], second[0], third[0]) == ([1, 1, 1], [2, 1, 1], [3, 2, 1])
    assert replayed == second and len(first[1] & second[1]) == 3
    with pytest.raises(StateError, match="8 buckets"):
        merge_batch(3, 1, num_buckets=8)


def test_weekly_counts_include_year_one_placeholder_dates(store, deliver):
    deliver(
        price_changes.count_weekly_markdowns,
        "price_changes",
        (1, "D", date.min, 1, 1, 1, "K"),
    )
    counts_df = price_changes.weekly_markdown_counts(store)
    assert bag(counts_df.selectExpr("string(bow_date)", "line_cnt")) == bag(
        [("0000-12-31", 1)]
    )


def test_weekly_append_does_not_rewrite_existing_partitions(spark, store):
    weekly_table = WeeklyTable("numbers", "week")
    epoch = date(1970, 1, 1)
    with store.publish("batches") as txn:
        for n, week in enumerate(
            [run_date_plus(-7), run_date_plus(-7), RUN_DATE, RUN_DATE, RUN_DATE]
        ):
            batch_df = create_df(spark, "week date, n int", (week, n))
            assert weekly_table.append(txn, batch_df) == {(week - epoch).days}
    assert len(store.current().parts("numbers")) == 5
    assert bag(
        weekly_table.read(store.current(), [(RUN_DATE - epoch).days]), "n"
    ) == bag([(2,), (3,), (4,)])


def test_batch_merge_uses_adaptive_execution_to_handle_skew(deliver):
    plans = []

    def capture_plan(_, batch_df):
        counts_df = batch_df.groupBy("prod_id").count()
        plans.append(counts_df._jdf.queryExecution().executedPlan().nodeName())

    def start_query(stream_df, store):
        return start_merge_stream(stream_df, store, "probe", capture_plan, None)

    deliver(start_query, "geo_prod", make_snapshot_row(1, RUN_DATE, "ACTIVE"))
    assert plans == ["AdaptiveSparkPlan"]


def test_regression_check_skips_lookup_join_above_late_row_threshold(
    store, deliver, monkeypatch
):
    monkeypatch.setattr(snapshots, "_FEW_LATE_ROWS", 1)
    monkeypatch.delattr(snapshots, "lookup")
    start_query = snapshots.track_status_regressions
    previous_week_rows = (
        make_snapshot_row(prod_id, run_date_plus(-7), "ACTIVE")
        for prod_id in (1, 2, 3, 4)
    )
    deliver(
        start_query,
        "geo_prod",
        *previous_week_rows,
        make_snapshot_row(1, RUN_DATE, "ACTIVE"),
    )
    deliver(
        start_query,
        "geo_prod",
        make_snapshot_row(2, RUN_DATE, "ACTIVE"),
        make_snapshot_row(3, RUN_DATE, "CLEARANCE"),
    )
    regressions_df = snapshots.read_status_regressions(store)
    assert bag(regressions_df, "snapshot_dt", "prod_id") == bag([(RUN_DATE, 4)])

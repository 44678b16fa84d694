"""Export plans to the price optimizer: write feeds, log control totals and reconcile the two."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.errors import FeedError
from redtag.operators import export, withdrawal
from redtag.plans.run import Run
from redtag.session import run_in_parallel
from redtag.sources import schemas
from redtag.sources.feeds import FeedFormat, build_feed_manifest, read_feed
from redtag.sources.scratch import materialize
from redtag.sources.store import Draft, TableStore, Version

PLAN_FEED = "MD_IMPORT_PLAN"
WIDE_PLAN_FEED = "MD_IMPORT_PLAN_52"
MEMBER_FEED = "MD_IMPORT_PLAN_MEMBER"

_DELIVERY_JOB = "deliver_feeds"

# The source plan table for each feed. Any other feed exports the input table of the same name.
_FEED_TABLES = {PLAN_FEED: "headers", WIDE_PLAN_FEED: "headers", MEMBER_FEED: "members"}

# The name under which each feed's control total is logged.
_INTERFACE_TYPES = {
    PLAN_FEED: "STG_MDO_IMPORT_PLAN",
    WIDE_PLAN_FEED: "STG_MDO_IMPORT_PLAN_52",
    MEMBER_FEED: "STG_MDO_IMPORT_PLAN_MEMBER",
}

# The feeds whose control totals are logged when a feed is exported.
_CONTROL_TOTAL_FEEDS = {
    PLAN_FEED: (PLAN_FEED, MEMBER_FEED),
    WIDE_PLAN_FEED: (WIDE_PLAN_FEED,),
}


def _compute_control_totals(
    run: Run, version: Version, feeds: Sequence[str], counted_at: datetime | None
) -> DataFrame:
    tables = {
        _INTERFACE_TYPES[feed]: run.plan_table(_FEED_TABLES[feed], version)
        for feed in feeds
    }
    return export.interface_counts(
        tables, counted_at or datetime.combine(run.date, time())
    )


def log_interface_counts(run: Run, counted_at: datetime | None = None) -> DataFrame:
    """Append the control totals of all three feeds to the log, and return them."""
    step = run.step(
        "interface_counts", *([counted_at.isoformat()] if counted_at else [])
    )
    with run.state.publish(step) as draft:
        totals = _compute_control_totals(run, draft, list(_FEED_TABLES), counted_at)
        return draft.put("interface_counts", totals, step)


def find_obsolete_stored_plans(run: Run, version: Version | None = None) -> DataFrame:
    """Return the stored plans with nothing left to price, with a flag for each reason."""
    return withdrawal.find_obsolete_plans(
        run.plan_table("members", version),
        run.plan_table("holds", version),
        withdrawal.excluded_styles(run.inputs.styles),
        run.inputs.snapshot(run.date),
    )


def export_feed(run: Run, feed: str, counted_at: datetime | None = None) -> str:
    """Write a feed in its configured layout to a new output subfolder, and return the path.

    A plan feed first logs its control totals, then withdraws obsolete plans so that the export
    includes their removal. Nothing is marked as sent. Every completed export appends its totals to
    the log and supersedes the date's previous export, so `get_feed_folder` returns the new folder.
    """
    layout = export.read_layout(run.inputs.setup("layout"), feed)
    step = run.step("export", feed)
    with run.state.publish(step) as draft:
        if feed in _CONTROL_TOTAL_FEEDS:
            _log_totals_and_withdraw_plans(
                run, draft, _CONTROL_TOTAL_FEEDS[feed], counted_at
            )
        df = _get_export_table(run, draft, feed)
        with run.outputs.publish_slice(step) as delivery:
            folder = delivery.new_feed_folder()
            export.write_feed_with_layout(
                df, layout, _get_feed_format(run, layout), folder
            )
    return folder


def deliver_feeds(
    run: Run, destination: str, counted_at: datetime | None = None
) -> DataFrame:
    """Deliver both plan feeds and the member feed, with a manifest, to a folder on any file system.

    Control totals are logged and obsolete plans withdrawn once, as in `export_feed`. The delivery
    is a new folder under the destination, with one subfolder named after each feed. The manifest is
    built from the written files and stored alongside them in feed format. Only then does the
    delivery supersede the date's previous one and become visible to `get_delivery_folder`.

    Returns the manifest, with one row per file: feed, file number, file name, line count, size in
    bytes, SHA-256 and the feed's control total.
    """
    layouts = {
        feed: export.read_layout(run.inputs.setup("layout"), feed)
        for feed in _FEED_TABLES
    }
    step = run.step(_DELIVERY_JOB)
    target = TableStore(run.spark, destination, run.outputs.on_write)
    with run.state.publish(step) as draft, target.publish_slice(step) as delivery:
        totals = _log_totals_and_withdraw_plans(run, draft, list(layouts), counted_at)
        folder = delivery.new_feed_folder()

        def deliver_feed(feed: str, layout: export.FeedLayout) -> DataFrame:
            feed_folder = f"{folder}/{feed}"
            feed_format = _get_feed_format(run, layout)
            export.write_feed_with_layout(
                _get_export_table(run, draft, feed), layout, feed_format, feed_folder
            )
            feed_total = totals.filter(
                F.col("interface_type") == _INTERFACE_TYPES[feed]
            )
            control_count = (
                feed_total.agg(F.max("total_count")).scalar().alias("control_cnt")
            )
            feed_manifest = build_feed_manifest(run.spark, feed_format, feed_folder)
            return feed_manifest.select(
                F.lit(feed).alias("tab_name"), "*", control_count
            )

        feed_manifests = run_in_parallel(
            run.spark, *(partial(deliver_feed, *item) for item in layouts.items())
        )
        manifest = delivery.put(
            "manifest", reduce(DataFrame.unionByName, feed_manifests), step
        )
        columns = tuple(manifest.columns)
        manifest_layout = export.FeedLayout(
            columns, columns, "manifest", "txt", order_by=columns[:2]
        )
        single_file_format = manifest_layout.feed_format(run.date, manifest.count())
        export.write_feed_with_layout(
            manifest, manifest_layout, single_file_format, f"{folder}/manifest"
        )
    return manifest


def get_delivery_folder(run: Run, destination: str) -> str:
    """Return the folder of the latest complete delivery for the run date."""
    folder = (
        TableStore(run.spark, destination).current().feeds.get(run.step(_DELIVERY_JOB))
    )
    if not folder:
        raise FeedError(f"{destination} has no delivery for {run.date}")
    return folder


def _log_totals_and_withdraw_plans(
    run: Run, draft: Draft, feeds: Sequence[str], counted_at: datetime | None
) -> DataFrame:
    """Log the feeds' control totals, withdraw obsolete plans, and return the totals."""
    totals = _compute_control_totals(run, draft, feeds, counted_at)

    def withdraw_obsolete_plans() -> None:
        headers = run.plan_table("headers", draft)
        obsolete_plans = find_obsolete_stored_plans(run, draft)
        draft.replace("headers", withdrawal.withdraw_plans(headers, obsolete_plans))

    log_totals = partial(
        draft.put, "interface_counts", totals, f"{draft.step}/{uuid4().hex}"
    )
    return run_in_parallel(run.spark, log_totals, withdraw_obsolete_plans)[0]


def _get_feed_format(run: Run, layout: export.FeedLayout) -> FeedFormat:
    return layout.feed_format(run.date, run.config.lines_per_file)


def get_feed_folder(run: Run, feed: str) -> str:
    """Return the folder containing only the files of the feed's latest export for the run date."""
    folder = run.outputs.current().feeds.get(run.step("export", feed))
    if not folder:
        raise FeedError(f"{run.outputs.root} has no export of {feed} for {run.date}")
    return folder


def _get_export_table(run: Run, draft: Draft, feed: str) -> DataFrame:
    if feed in _FEED_TABLES:
        return run.plan_table(_FEED_TABLES[feed], draft)
    if feed.lower() in schemas.TABLES:
        return run.inputs.table(feed.lower())
    raise FeedError(f"the feed {feed!r} names no table")


def reconcile_member_feed(run: Run) -> DataFrame:
    """Read the run date's member feed as the downstream consumer would, and validate it.

    Raises `FeedError` if a file's header line doesn't match the layout. Malformed lines go to the
    feed_quarantine table, and feed_reconciliation records whether the line count equals the
    control total of the exported state. Returns the parsed records.
    """
    layout = export.read_layout(run.inputs.setup("layout"), MEMBER_FEED)
    feed_df = read_feed(run.spark, get_feed_folder(run, MEMBER_FEED))
    paths = feed_df.inputFiles()
    lines = materialize(feed_df, "feed_lines")
    valid_header_count = lines.filter(
        (F.col("line_no") == 0) & (F.col("line") == layout.heading)
    ).count()
    if valid_header_count != len(paths):
        raise FeedError(
            f"{len(paths) - valid_header_count} of the files don't begin with {layout.heading!r}"
        )

    records = export.parse_records(lines.filter("line_no > 0"), schemas.MEMBER_FEED)
    malformed = records.filter("NOT well_formed").select("file_name", "line_no", "line")
    exported_state = run.state.after(run.step("export", MEMBER_FEED))
    reconciliation = (
        _compute_control_totals(run, exported_state, [MEMBER_FEED], None)
        .select("interface_type", "interface_date", "total_count")
        .withColumn("line_total", records.agg(F.count("*")).scalar())
        .withColumn("reconciled", F.expr("line_total = total_count"))
    )
    step = run.step("reconcile", MEMBER_FEED)
    with run.outputs.publish(step) as draft:
        run_in_parallel(
            run.spark,
            lambda: draft.put("feed_quarantine", malformed, step),
            lambda: draft.put("feed_reconciliation", reconciliation, step),
        )
    return records

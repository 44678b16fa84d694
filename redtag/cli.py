"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from inspect import signature

from pyspark.sql import SparkSession

from redtag.config import PlannerConfig, read_config
from redtag.errors import PlannerError
from redtag.operators.locations import store_groups
from redtag.operators.rules import get_chain_id_by_name
from redtag.plans import audit, export, ingest, planning, preview, upkeep, weekly
from redtag.plans.run import Run
from redtag.queries.catalog import get_all_queries
from redtag.session import build_session
from redtag.sources.calendars import SuppliedCalendars
from redtag.sources.inputs import InputTables
from redtag.sources.store import TableStore
from redtag.streaming import price_changes, snapshots
from redtag.streaming.runner import read_file_stream

_STREAM_SOURCE_TABLES = {
    "latest-markdowns": "price_changes",
    "weekly-markdown-counts": "price_changes",
    "status-regressions": "geo_prod",
    "last-known-pairs": "geo_prod",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command and return its exit code: 0 on success, 1 on a `PlannerError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("redtag").setLevel(logging.INFO)
    try:
        args.handle(SparkSession.getActiveSession() or build_session(), args)
    except PlannerError as error:
        print(f"redtag: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="redtag", description="Weekly retail markdown planning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        summary = doc_source.__doc__.splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handle=handler)
        return subparser

    def add_job(name: str, job_fn: Callable, **options: tuple[str, dict]) -> None:
        """Add a subcommand that calls ``job_fn(run, ...)`` with one keyword argument per option."""

        def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
            run = Run(
                spark,
                *_get_run_dirs(args),
                args.run_date,
                **_load_run_kwargs(spark, args),
            )
            run.inputs.check()
            job_fn(run, **{keyword: getattr(args, keyword) for keyword in options})

        subparser = _add_run_options(add_command(name, run_job, job_fn))
        for keyword, (flag, arg_kwargs) in options.items():
            subparser.add_argument(flag, dest=keyword, **arg_kwargs)

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    counted_at = ("--counted-at", {"type": datetime.fromisoformat, "metavar": "TIME"})
    slice_kwargs = {"nargs": 2, "metavar": ("TYPE", "SEASON")}
    sendable_tables = upkeep.SENDABLE_TABLES

    _add_run_options(add_command("weekly", _run_weekly, _run_weekly)).add_argument(
        "--since",
        help="first make up for the missed weeks from this run date on",
        **date_kwargs,
    )
    _add_run_options(
        add_command("rehearse-recovery", _run_recovery_drill, weekly.rehearse_recovery)
    )
    add_job("maintain", upkeep.maintain_plans)
    add_job("classify", planning.classify_items)
    add_job("find-eligible", planning.find_eligible)
    add_job("create", planning.create_plans, only=("--only", slice_kwargs))
    add_job(
        "create-slices",
        planning.create_slices,
        at_once=("--at-once", {"type": int, "default": 4}),
    )
    add_job("move", upkeep.move_plans)
    add_job(
        "refresh-periods",
        upkeep.refresh_periods,
        business_date=("--business-date", date_kwargs),
    )
    add_job("log-changes", upkeep.log_member_changes)
    add_job(
        "preview",
        _write_rule_change_preview,
        proposal=("--proposal", {"required": True, "metavar": "PARQUET"}),
    )
    add_job("audit-parameters", audit.audit_missing_parameters)
    add_job("audit-overrides", audit.audit_missing_overrides)
    add_job(
        "export",
        export.export_feed,
        feed=("--feed", {"required": True}),
        counted_at=counted_at,
    )
    destination = ("--to", {"required": True, "metavar": "URI"})
    add_job(
        "deliver", export.deliver_feeds, destination=destination, counted_at=counted_at
    )
    add_job("reconcile", export.reconcile_member_feed)
    add_job(
        "mark-sent",
        upkeep.mark_sent,
        tables=(
            "--tables",
            {"nargs": "+", "choices": sendable_tables, "default": sendable_tables},
        ),
    )
    add_job("repair", upkeep.repair_plan_state)
    add_job("archive", upkeep.archive_plans)
    add_job("withdraw-excluded", upkeep.withdraw_excluded_members)
    add_job("log-counts", export.log_interface_counts, counted_at=counted_at)
    add_job(
        "load-snapshots",
        ingest.load_snapshots,
        dates=("--dates", {"nargs": "+", **date_kwargs}),
    )
    add_job("validate", ingest.validate_references)
    add_job("status-history", ingest.write_status_history)

    stream_parser = _add_run_options(add_command("stream", _run_stream, _run_stream))
    stream_parser.add_argument("table", choices=_STREAM_SOURCE_TABLES)
    stream_parser.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="such as '10 minutes'; by default, stop when caught up"
    )

    query_parser = add_command("query", _run_query, _run_query)
    query_parser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    query_parser.add_argument("--run-date", required=True, **date_kwargs)
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )

    tables_parser = add_command("tables", _list_tables, _list_tables)
    tables_parser.add_argument("folder", help="a state or output folder")
    view_group = tables_parser.add_mutually_exclusive_group()
    view_group.add_argument(
        "--show", metavar="TABLE", help="print the first rows of a table"
    )
    view_group.add_argument(
        "--unused",
        type=int,
        metavar="N",
        help="list folders that the last N versions don't use",
    )
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--state", required=True, help="folder of the plan state; may start empty"
    )
    parser.add_argument(
        "--output", required=True, help="folder for feeds, audits and other results"
    )
    parser.add_argument(
        "--run-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    parser.add_argument("--config", help="TOML file with the fields of PlannerConfig")
    parser.add_argument(
        "--special-chain", metavar="NAME", help="find the special chain by its name"
    )
    parser.add_argument(
        "--calendars", metavar="FOLDER", help="your own outdates and period strings"
    )
    return parser


def _get_run_dirs(args: argparse.Namespace) -> tuple[str, str, str]:
    return args.input, args.state, args.output


def _load_run_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load the configuration and optional calendars as keyword arguments for a run."""
    config = read_config(args.config) if args.config else PlannerConfig()
    if args.special_chain:
        chain_id = get_chain_id_by_name(
            InputTables(spark, args.input).classes, args.special_chain
        )
        config = replace(config, special_chain_id=chain_id)
    if args.calendars:
        return {
            "config": config,
            "calendars": SuppliedCalendars.read(spark, args.calendars),
        }
    return {"config": config}


def _run_weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full weekly cycle, or resume an interrupted one."""
    start_date = args.since or args.run_date
    weekly.backfill(
        spark,
        *_get_run_dirs(args),
        start_date,
        args.run_date,
        **_load_run_kwargs(spark, args),
    )


def _run_recovery_drill(spark: SparkSession, args: argparse.Namespace) -> None:
    weekly.rehearse_recovery(
        spark, *_get_run_dirs(args), args.run_date, **_load_run_kwargs(spark, args)
    )


def _write_rule_change_preview(run: Run, proposal: str) -> None:
    """Write the table rule_change_preview: what a proposed plan_setup would change this week."""
    preview_df = preview.preview_rule_change(run, run.spark.read.parquet(proposal))
    with run.outputs.publish_slice(run.step("preview_rule_change")) as draft:
        draft.put("rule_change_preview", preview_df, "all")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates an output table as input files arrive."""
    stream_df = read_file_stream(
        spark, _STREAM_SOURCE_TABLES[args.table], args.arrivals
    )
    store = TableStore(spark, f"{args.output}/{args.table}")
    if args.table == "latest-markdowns":
        inputs = InputTables(spark, args.input)
        groups = store_groups(inputs.stores, inputs.setup("cluster_group"))
        query = price_changes.track_latest_markdowns(
            stream_df, inputs.skus, groups, store, args.run_date, args.interval
        )
    else:
        start_query = {
            "weekly-markdown-counts": price_changes.count_weekly_markdowns,
            "status-regressions": snapshots.track_status_regressions,
            "last-known-pairs": snapshots.track_last_known_pairs,
        }[args.table]
        query = start_query(stream_df, store, args.interval)
    query.awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on the input tables without modifying state."""
    query = get_all_queries()[args.name]
    query_kwargs = (
        {"run_date": args.run_date} if "run_date" in signature(query).parameters else {}
    )
    InputTables(spark, args.input).check()
    result = query(spark, args.input, **query_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _list_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of each current table and feed in a state or output folder."""
    store = TableStore(spark, args.folder)
    if args.show:
        store.read(args.show).show(truncate=False)
    elif args.unused is not None:
        print(*store.unused_folders(args.unused), sep="\n")
    else:
        version = store.current()
        for table in version.tables:
            for partition, path in version.parts(table).items():
                print(table, partition, path, sep="\t")
        for step, path in version.feeds.items():
            print("feed", step, path, sep="\t")

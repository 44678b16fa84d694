"""Queries that export the price optimizer feeds and read the files back line by line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.plans import export
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run
from redtag.sources.feeds import read_feed


def interface_counts(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Log and return the control totals for rows pending export."""
    return export.log_interface_counts(dry_run(spark, input_dir, run_date))


def export_members(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export and return the feed of pending members."""
    paths = export.export_feed(dry_run(spark, input_dir, run_date), export.MEMBER_FEED)
    return read_feed(spark, paths)


def export_plans(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export and return the feed of new, changed and withdrawn plans."""
    paths = export.export_feed(dry_run(spark, input_dir, run_date), export.PLAN_FEED)
    return read_feed(spark, paths)


def export_plans_wide(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export and return the wide plan feed, which includes every pricing policy column."""
    paths = export.export_feed(
        dry_run(spark, input_dir, run_date), export.WIDE_PLAN_FEED
    )
    return read_feed(spark, paths)


def export_snapshot_history(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export and return the feed of all snapshots, globally sorted across its files."""
    paths = export.export_feed(dry_run(spark, input_dir, run_date), "GEO_PROD")
    return read_feed(spark, paths)


def deliver_feeds(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Deliver both plan feeds and the member feed, and return a manifest with one row per file."""
    run = dry_run(spark, input_dir, run_date)
    return export.deliver_feeds(run, f"{run.outputs.root}/optimizer")


def export_reconciliation(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count member feed lines by plan and action, as the downstream consumer would parse them."""
    run = dry_run(spark, input_dir, run_date)
    export.export_feed(run, export.MEMBER_FEED)
    records = export.reconcile_member_feed(run)
    per_plan = records.groupBy("well_formed", "mdo_plan_nm", "action_cd")
    return per_plan.agg(F.count("*").alias("line_cnt"))

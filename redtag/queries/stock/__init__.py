"""Queries for store stock age, status history and plan coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from redtag.config import SplitLimits
from redtag.operators import integrity, locations, stock_reports
from redtag.plans import ingest
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run
from redtag.sources.inputs import InputTables


def fiscal_week_receipts(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count each store's stock by the fiscal week of its last receipt."""
    inputs = InputTables(spark, input_dir)
    return stock_reports.count_receipts_by_fiscal_week(
        inputs.snapshot(run_date), inputs.calendar
    )


def plan_coverage_rollup(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up clearance stock, planned stock and price reductions at every hierarchy level."""
    inputs = InputTables(spark, input_dir)
    running_members = integrity.filter_running_members(
        inputs.members, inputs.headers, run_date
    )
    return stock_reports.build_plan_coverage_rollup(
        inputs.snapshot(run_date), running_members, inputs.styles, inputs.classes
    )


def status_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pair's status history as intervals of weeks with the same status."""
    return ingest.write_status_history(dry_run(spark, input_dir, DEFAULT_RUN_DATE))


def approx_plan_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate which classes and cluster groups could exceed the plan size limits each week."""
    inputs = InputTables(spark, input_dir)
    groups = locations.store_groups(inputs.stores, inputs.setup("cluster_group"))
    return stock_reports.approx_plan_sizes(
        inputs.snapshots, inputs.styles, groups, SplitLimits()
    )


def approx_stock_age(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute percentiles of days since the last receipt, to help set minimum selling weeks."""
    inputs = InputTables(spark, input_dir)
    return stock_reports.compute_stock_age_percentiles(
        inputs.snapshot(run_date), inputs.styles, run_date
    )

"""Data quality checks for the inputs and conflict checks for the stored plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.operators import families, integrity, locations, markdowns, withdrawal
from redtag.operators.snapshots import ACCEPTED
from redtag.plans import ingest
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run
from redtag.sources.inputs import InputTables


def load_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load snapshots and count accepted and quarantined rows by date, store and verdict."""
    run = dry_run(spark, input_dir, DEFAULT_RUN_DATE)
    ingest.load_snapshots(run)
    accepted = run.outputs.read(ingest.CLEAN_SNAPSHOTS).withColumn(
        "verdict", F.lit(ACCEPTED)
    )
    return (
        accepted.unionByName(run.outputs.read(ingest.SNAPSHOT_QUARANTINE))
        .groupBy("snapshot_dt", "loc", "verdict")
        .agg(F.count("*").alias("row_cnt"))
    )


def validate_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find item and store IDs missing from master data, whose rows would be silently dropped."""
    return ingest.validate_references(dry_run(spark, input_dir, DEFAULT_RUN_DATE))


def plan_state_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored plan inconsistencies from interrupted runs, tied rules and truncated names."""
    inputs = InputTables(spark, input_dir)
    store_groups = locations.store_groups(inputs.stores, inputs.setup("cluster_group"))
    return integrity.check_plan_state_integrity(
        inputs.headers, inputs.members, store_groups
    )


def double_planned_geo_prods(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find pairs that are in multiple running plans and could receive conflicting prices."""
    inputs = InputTables(spark, input_dir)
    running_members = integrity.filter_running_members(
        inputs.members, inputs.headers, run_date
    )
    return integrity.find_double_planned_geo_prods(running_members)


def stale_holds(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find expired holds that were never released, and the members they would withdraw."""
    inputs = InputTables(spark, input_dir)
    active_members = withdrawal.filter_active_members(inputs.members, inputs.headers)
    return integrity.find_stale_holds(inputs.holds, active_members, run_date)


def overlapping_plan_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group plans connected by shared pairs into families that must be reviewed together."""
    return families.find_overlapping_plan_families(
        InputTables(spark, input_dir).members
    )


def markdowns_during_plans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find members that were marked down outside their plan while it was running."""
    inputs = InputTables(spark, input_dir)
    return markdowns.count_markdowns_during_plans(
        inputs.table("price_changes"), inputs.skus, inputs.members, inputs.headers
    )

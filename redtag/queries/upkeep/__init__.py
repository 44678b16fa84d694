"""Queries for the weekly maintenance of existing plans, members and holds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.functions.conditions import IS_OPEN
from redtag.keys import PLAN_KEYS
from redtag.operators import holds, moves, retention, updates, withdrawal
from redtag.operators.joins import count_found
from redtag.plans import export, upkeep
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run
from redtag.sources.inputs import InputTables


def complete_plans(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Mark ended plans as completed and return the live headers with completed member counts."""
    run = dry_run(spark, input_dir, run_date)
    headers = retention.complete_plans(run.inputs.headers, run_date)
    _, members = upkeep.route_plan_rows(run)
    return count_found(
        headers.select(*PLAN_KEYS, "end_dt", "status", "update_dt"),
        members.filter("just_completed"),
        PLAN_KEYS,
        "members_completed",
    )


def archive_plans(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Archive plans and count the live, archived and deleted headers and members per plan."""
    return upkeep.archive_plans(dry_run(spark, input_dir, run_date))


def release_holds(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Release the holds of archived plans and return the remaining holds."""
    run = dry_run(spark, input_dir, run_date)
    _, members = upkeep.route_plan_rows(run)
    return holds.release_holds(
        run.inputs.holds, members.filter(F.col("place") != retention.LIVE)
    )


def status_regressions(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find pairs that reverted to full price, became inactive or went missing since last week."""
    return holds.status_regressions(InputTables(spark, input_dir).snapshots, run_date)


def record_holds(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return new holds for sent members whose status regressed."""
    run = dry_run(spark, input_dir, run_date)
    headers, members = upkeep.route_plan_rows(run)
    is_live = F.col("place") == retention.LIVE
    return holds.record_holds(
        holds.release_holds(run.inputs.holds, members.filter(~is_live)),
        holds.status_regressions(run.inputs.snapshots, run_date),
        members.filter(is_live),
        headers.filter(is_live),
        run_date,
    )


def withdraw_held_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Withdraw members that match a stored hold and return all live members."""
    inputs = InputTables(spark, input_dir)
    return withdrawal.withdraw_held_members(
        inputs.members, inputs.headers, inputs.holds
    )


def withdraw_excluded_members(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Withdraw members for excluded styles and clearance stores, and return all live members."""
    run = dry_run(spark, input_dir, run_date)
    upkeep.withdraw_excluded_members(run)
    return run.state.read("members")


def withdraw_dead_plans(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return open plans with nothing left to price, with the reason and affected header count."""
    run = dry_run(spark, input_dir, run_date)
    open_headers = run.inputs.headers.filter(IS_OPEN)
    obsolete_plans = count_found(
        export.find_obsolete_stored_plans(run),
        open_headers,
        PLAN_KEYS,
        "headers_updated",
    )
    return obsolete_plans.filter("headers_updated > 0")


def maintain_plans(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run all weekly maintenance steps and return the remaining live members."""
    run = dry_run(spark, input_dir, run_date)
    upkeep.maintain_plans(run)
    return run.state.read("members")


def repair_plan_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair the plan state and report kept, relinked and quarantined rows by table and plan."""
    return upkeep.repair_plan_state(dry_run(spark, input_dir, DEFAULT_RUN_DATE))


def move_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Move queued products to FAB and return all live members with old and new plan names."""
    inputs = InputTables(spark, input_dir)
    members = inputs.members.selectExpr("mdo_plan_nm AS old_plan_nm", "*")
    return moves.reassign_members_to_fab(
        members, moves.find_members_to_move(members, inputs.move_queue)
    )


def move_plans(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Move queued products to FAB plans and return the live headers with member counts."""
    run = dry_run(spark, input_dir, run_date)
    upkeep.move_plans(run)
    headers = run.state.read("headers").select(
        *PLAN_KEYS,
        "merch_type",
        "source",
        "status",
        "action_cd",
        "end_dt",
        "sell_through_type",
        "inv_pool_geo_lvl",
        "max_disc_pct_for_next_markdn",
    )
    return count_found(headers, run.state.read("members"), PLAN_KEYS, "member_cnt")


def refresh_periods(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return forced plans whose periods changed in the calendar, with counts of rows to resend."""
    run = dry_run(spark, input_dir, run_date)
    running_members = run.inputs.members.filter(updates.IS_UPDATABLE)
    return (
        upkeep.refresh_periods(run)
        .withColumnRenamed("new_periods", "allowed_markdn_periods")
        .transform(count_found, run.inputs.headers, PLAN_KEYS, "headers_updated")
        .transform(count_found, running_members, PLAN_KEYS, "members_updated")
    )


def member_change_log(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the log of member rows removed or added by maintenance, moves and period changes."""
    return upkeep.log_member_changes(dry_run(spark, input_dir, run_date))


def mark_sent(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Mark pending rows as sent and count header and member rows by plan, action and status."""
    run = dry_run(spark, input_dir, run_date)
    upkeep.mark_sent(run)
    group_cols = (*PLAN_KEYS, "action_cd", "status")
    headers, members = (
        upkeep.read_with_export_flag(run.state.current(), table).select(
            F.lit(f"plan_{table}").alias("table_name"), *group_cols, "exported"
        )
        for table in upkeep.SENDABLE_TABLES
    )
    return (
        headers.unionByName(members)
        .groupBy("table_name", *group_cols)
        .agg(F.count("*").alias("row_cnt"), F.count_if("exported").alias("changed_cnt"))
    )

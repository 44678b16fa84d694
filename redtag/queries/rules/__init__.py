"""Queries for settings, rules and rule coverage of this week's merchandise."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.keys import OVERRIDE_KEYS, PARAMETER_KEYS
from redtag.operators import audits, rules
from redtag.plans import audit
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run, build_planning_week
from redtag.sources.inputs import InputTables


def run_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the four settings required for plan creation and whether each is valid."""
    return rules.run_settings(InputTables(spark, input_dir).setup("setting"))


def parameter_outdates(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each timing rule with the outdate for its fiscal month and week, or null if none."""
    parameters = build_planning_week(spark, input_dir, run_date).dated_parameters
    fiscal_week_cols = ("fiscal_month_outdate", "fiscal_week_outdate")
    return parameters.select(
        "setup_id", "season_code", "rank", *fiscal_week_cols, "outdate"
    )


def active_parameters(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each active timing rule with the date by which its season's plans must end."""
    return build_planning_week(spark, input_dir, run_date).active_parameters


def candidate_log(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the merchandise categories that are ready for planning and therefore need rules."""
    return build_planning_week(spark, input_dir, run_date).candidate_log


def audit_missing_parameters(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find merchandise that is ready for planning but has no timing rule."""
    return audit.audit_missing_parameters(dry_run(spark, input_dir, run_date))


def missing_parameter_report(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report missing timing rules at the granularity planners use to define them."""
    run = dry_run(spark, input_dir, run_date)
    audit.audit_missing_parameters(run)
    return run.outputs.read("missing_parameter_report")


def cluster_group_parameter_gaps(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find merchandise with no timing rule in a cluster group, even if other groups have one."""
    week = build_planning_week(spark, input_dir, run_date)
    return audits.find_rule_gaps(
        week.candidate_log, week.active_parameters, PARAMETER_KEYS
    )


def audit_missing_overrides(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find merchandise that is ready for planning but has no pricing policy."""
    return audit.audit_missing_overrides(dry_run(spark, input_dir, run_date))


def missing_override_alerts(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return alerts for departments that have merchandise without a pricing policy."""
    run = dry_run(spark, input_dir, run_date)
    audit.audit_missing_overrides(run)
    return run.outputs.read("alerts")


def override_usage(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report which pricing rules are unused, always outranked or tied with another rule."""
    week = build_planning_week(spark, input_dir, run_date)
    has_rank = F.col("rank").isNotNull()
    return audits.summarise_rule_usage(
        week.unaligned_candidates, week.overrides, OVERRIDE_KEYS, has_rank
    )


def parameter_usage(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report which unexpired timing rules are unused, always outranked or tied, ignoring supply.

    As in planning, an unranked rule applies only when no ranked rule matches. Among rules with the
    same keys and rank, only those with the next outdate are considered.
    """
    week = build_planning_week(spark, input_dir, run_date)
    unexpired = week.dated_parameters.filter(rules.is_unexpired(run_date))
    in_force = rules.is_in_force(run_date)
    return audits.summarise_rule_usage(
        week.unaligned_candidates, unexpired, PARAMETER_KEYS, in_force
    )

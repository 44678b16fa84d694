"""Queries for the product-store pairs that are eligible for planning this week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from redtag.keys import PAIR_KEYS
from redtag.operators import eligibility, explanations
from redtag.operators.joins import lookup
from redtag.plans import planning
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run, build_planning_week
from redtag.sources.store import PART


def new_geo_prods(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the pairs on sale that qualify for planning and are neither in a plan nor on hold."""
    return build_planning_week(spark, input_dir, run_date).new_pairs


def kill_price_items(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return eligible stock already priced at or below its kill price (final discount price)."""
    return build_planning_week(spark, input_dir, run_date).kill_price_items


def new_stores(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return stores in their opening grace period, whose receipts do not delay markdowns."""
    return build_planning_week(spark, input_dir, run_date).new_stores


def receipt_dates(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return first/last receipt dates per eligible product and cluster group, planned or not."""
    return build_planning_week(spark, input_dir, run_date).receipts.drop(
        "pair_cnt", PART
    )


def find_eligible(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each eligible pair with the running plan it joins as a late member, if any."""
    run = dry_run(spark, input_dir, run_date)
    planning.classify_items(run)
    planning.find_eligible(run)
    state = run.state.current()
    late_members = state.read("members", [run.step(planning.FIND)]).drop(
        "action_cd", "status"
    )
    return lookup(
        state.read("eligible_pairs"), late_members, PAIR_KEYS, nulls_alike=True
    )


def eligibility_funnel(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize by department why pairs are eligible or ineligible for a new plan."""
    week = build_planning_week(spark, input_dir, run_date).keep("priced_pairs")
    snapshot = week.inputs.snapshot(run_date)
    return explanations.build_eligibility_funnel(
        eligibility.summarize_pairs(snapshot, week.members, week.holds, run_date),
        week.inputs.styles,
        week.plannable_styles,
        week.regular_stores,
        week.priced_stock,
        week.late_members,
    )


def late_join_members(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the member rows that add newly eligible stores to running plans."""
    return (
        build_planning_week(spark, input_dir, run_date)
        .keep("priced_pairs")
        .late_members
    )

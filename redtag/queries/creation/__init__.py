"""Queries that build new plans and their members from products due for markdown."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from redtag.config import PlannerConfig, SplitLimits
from redtag.keys import CANDIDATE_KEYS, PAIR_KEYS, PLAN_KEYS, PRODUCT_GROUP_KEYS
from redtag.operators import assembly, calendar, explanations
from redtag.operators.joins import count_found
from redtag.plans import planning
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run, build_planning_week

_SWEEP_LIMITS = (SplitLimits(), SplitLimits(30, 100, 1_400), SplitLimits(10, 30, 100))


def approval_week_ends(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Align each raw plan end date to the end of a markdown approval week for its group."""
    week = build_planning_week(spark, input_dir, run_date)
    raw_end_dates = week.kept_products.select("group_no", "end_date").distinct()
    return calendar.snap_to_approval_week(raw_end_dates, week.inputs.calendar)


def named_plan_products(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each due product with its plan's base name and published dates."""
    products = build_planning_week(spark, input_dir, run_date).named_products
    return products.select(
        "base_name", *CANDIDATE_KEYS, "pcms_mkdn", "start_dt", "end_dt"
    )


def plan_buckets(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each new plan's products with the row numbers and buckets used to split it."""
    products = build_planning_week(spark, input_dir, run_date).plan_products
    return products.select(
        "base_name", "row_no", *PRODUCT_GROUP_KEYS, "style_cnt", "style_bucket"
    )


def split_plan_members(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Expand each planned product to its eligible stores, with the plan name after splitting."""
    week = build_planning_week(spark, input_dir, run_date).keep("priced_pairs")
    members = assembly.expand_to_stores(
        week.plan_products, week.eligible_pairs, week.store_groups, week.layout
    )
    return members.select(
        "base_name", "row_no", *PAIR_KEYS, "cluster_group_id", "store_cnt", *PLAN_KEYS
    )


def plan_policies(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each new plan with the pricing policy from its top-ranked override."""
    return build_planning_week(spark, input_dir, run_date).policies


def plan_periods(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the allowed and required markdown weeks for forced or recently marked-down plans."""
    return build_planning_week(spark, input_dir, run_date).periods


def publish_members(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Append the members of new plans that have a policy to the member table and return them."""
    run = dry_run(spark, input_dir, run_date)
    with run.state.publish(run.step("publish_members")) as draft:
        week = planning.load_stored_week(run, draft).keep("priced_pairs")
        return run.append(
            draft, "members", week.new_members, run.step("publish_members")
        )


def create_plans(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Create this week's plans and return their headers with member counts."""
    headers, members = planning.plan_week(dry_run(spark, input_dir, run_date))
    return count_found(headers, members, PLAN_KEYS, "member_cnt")


def create_plans_for_slice(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    plan_slice: tuple[str, str] = ("SEA", "SU"),
) -> DataFrame:
    """Create plans for one (merchandise type, season) slice and return the new members."""
    _, members = planning.plan_week(dry_run(spark, input_dir, run_date), plan_slice)
    return members


def create_slices_side_by_side(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    max_workers: int = 8,
) -> DataFrame:
    """Plan all (type, season) slices concurrently and return what each adds to the state."""
    run = dry_run(spark, input_dir, run_date)
    run.checked_settings()
    planning.classify_items(run)
    planning.find_eligible(run)
    return planning.create_slices(run, max_workers)


def candidate_outcomes(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    config: PlannerConfig = PlannerConfig(),
) -> DataFrame:
    """Label each candidate (product, cluster group) as planned or by the step that dropped it."""
    week = build_planning_week(spark, input_dir, run_date, config).keep(
        "gated_matches", "due_products"
    )
    remaining_by_step = {
        "no_parameter": week.gated_matches,
        "supply": week.passing_matches,
        "not_due": week.due_products,
        "conflict": week.kept_products,
        "no_end_week": week.plan_products,
        "oversize": week.plan_products.filter("mdo_plan_nm IS NOT NULL"),
        "no_override": week.published_products,
    }
    return explanations.get_candidate_outcomes(
        week.unaligned_candidates, remaining_by_step
    )


def split_limit_sweep(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limit_sets: Sequence[SplitLimits] = _SWEEP_LIMITS,
) -> DataFrame:
    """Report the resulting plans, oversized plans and dropped members per set of size limits."""
    products = build_planning_week(spark, input_dir, run_date).numbered_products
    return explanations.sweep_split_limits(products, limit_sets)


def plan_name_collisions(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find new plans whose names would collide in the price optimizer."""
    week = build_planning_week(spark, input_dir, run_date)
    return explanations.find_plan_name_collisions(week.policies, week.headers)

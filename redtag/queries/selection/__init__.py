"""Queries that filter candidates down to the products due for a plan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from redtag.keys import CANDIDATE_KEYS
from redtag.operators import (
    candidates,
    explanations,
    families,
    markdowns,
    supply,
    timing,
)
from redtag.plans import planning
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run, build_planning_week

_MATCH = (*CANDIDATE_KEYS, "rank", "sell_days", "dur_days", "outdate", "pcms_mkdn")


def plan_candidates(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the candidate products per cluster group, with their hierarchy and receipt dates."""
    return build_planning_week(spark, input_dir, run_date).candidates.drop("pair_cnt")


def group_receipt_dates(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Preview the candidates' receipt dates as if they were aligned across each plan group."""
    aligned = candidates.align_group_receipts(
        build_planning_week(spark, input_dir, run_date).candidates
    )
    return aligned.select(*CANDIDATE_KEYS, "first_received", "last_received")


def recent_markdowns(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return last week's markdown price changes by product and cluster group."""
    week = build_planning_week(spark, input_dir, run_date)
    return markdowns.get_recent_markdowns(week.recent_markdown_lines, week.inputs.skus)


def parameter_matches(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join each candidate to all matching timing rules, regardless of rank."""
    week = build_planning_week(spark, input_dir, run_date)
    matches = timing.match_parameters(week.flagged_candidates, week.active_parameters)
    return matches.select(*_MATCH).distinct()


def stock_blocked_styles(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return styles with enough warehouse stock, loose or in one pack, to delay a markdown."""
    return build_planning_week(spark, input_dir, run_date).blocked_styles


def supply_gate(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each rule match with flags for whether orders or warehouse stock block it."""
    matches = build_planning_week(spark, input_dir, run_date).gated_matches
    return matches.select(
        *_MATCH, "order_blocked", "stock_blocked", "passes"
    ).distinct()


def plan_dates(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each candidate's plan start and end dates under its top-ranked timing rule."""
    products = build_planning_week(spark, input_dir, run_date).dated_products
    result_cols = ("start_date", "due", "move_to_fab", "end_date")
    return products.select(
        *CANDIDATE_KEYS, "merch_type", "rank", "pcms_mkdn", *result_cols
    ).distinct()


def cluster_conflicts(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the due products, flagging those superseded by an overlapping cluster group."""
    due_products = build_planning_week(spark, input_dir, run_date).due_products
    result_cols = ("move_to_fab", "end_date", "in_conflict", "kept")
    return due_products.select(
        *CANDIDATE_KEYS, "rank", "pcms_mkdn", *result_cols
    ).distinct()


def refresh_move_queue(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    slices: Sequence[timing.Slice] = (("SEA", "SU"), ("SEA", "FA"), ("SEA", "RS")),
) -> DataFrame:
    """Overwrite the given move queue slices with this week's products and return the queue."""
    run = dry_run(spark, input_dir, run_date)
    planning.refresh_move_queue(
        run, slices, build_planning_week(spark, input_dir, run_date).settings
    )
    return run.state.read("move_queue")


def upcoming_markdowns(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Forecast the volume due in each future run, assuming unchanged receipts, supply and rules."""
    week = build_planning_week(spark, input_dir, run_date).keep("priced_pairs")
    stock = week.priced_stock
    return explanations.upcoming_markdowns(
        week.dated_products, stock, week.store_groups
    )


def stock_threshold_sweep(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Sequence[int] = (0, 65, 130, 260, 520, 1040),
) -> DataFrame:
    """Count the candidate products that each warehouse stock threshold would block."""
    week = build_planning_week(spark, input_dir, run_date)
    stock = week.style_stock
    return explanations.sweep_stock_thresholds(
        week.unaligned_candidates, stock, thresholds
    )


def pack_linked_styles(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Group styles connected by mixed packs into families and report which are stock-blocked."""
    week = build_planning_week(spark, input_dir, run_date)
    pack_styles = supply.get_pack_styles(
        week.inputs.table("supply_lines"), week.inputs.skus
    )
    return families.find_pack_linked_styles(pack_styles, week.blocked_styles)

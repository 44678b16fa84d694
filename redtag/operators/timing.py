"""Compute plan start and end dates for each candidate.

A product has at most one row per cluster group, plan group and rule. None of these grows with the
assortment, so the per-product windows here stay small. They need no shuffle if the input is already
partitioned by product.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.keys import PARAMETER_KEYS, PRODUCT_KEYS, PRODUCT_GROUP_KEYS, SLICE_KEYS
from redtag.operators.rules import filter_best_ranked, match_rules

Slice = tuple[str, str]

# The ready date is the end of the minimum full-price selling period. The pivot date is the latest
# date on which a full-length plan can start and still end by the outdate.
_READY = "date_add(last_received, sell_days)"
_PIVOT = "date_sub(outdate, dur_days)"
_RECEIVED_BY_PIVOT = f"({_PIVOT} > first_received AND {_PIVOT} >= last_received)"


def match_parameters(candidates: DataFrame, parameters: DataFrame) -> DataFrame:
    """Join candidates to matching timing rules, adding rank, sell_days, dur_days and outdate."""
    rules = parameters.selectExpr(
        *PARAMETER_KEYS,
        "rank",
        "7 * min_selling_week AS sell_days",
        "7 * plan_duration_week AS dur_days",
        "outdate",
    )
    return match_rules(candidates, rules, PARAMETER_KEYS)


def select_best_parameter(eligible_matches: DataFrame) -> DataFrame:
    """Keep the best-ranked matches that passed the supply checks, per product and cluster group."""
    return filter_best_ranked(eligible_matches, PRODUCT_GROUP_KEYS)


def plan_start_dates(timed: DataFrame, run_date: date) -> DataFrame:
    """Add the raw start_date and a due flag.

    A row is due if it starts on or before the run date, or its product was recently marked down.
    Seasonal products whose receipt dates span the pivot date get a null start date.
    """
    start_date = F.expr(f"""CASE WHEN merch_type = 'FAB' THEN {_READY}
                 WHEN {_PIVOT} < first_received THEN first_received
                 WHEN merch_type = 'PSEA' AND {_PIVOT} >= first_received THEN {_PIVOT}
                 WHEN merch_type = 'SEA' AND {_RECEIVED_BY_PIVOT} THEN {_READY}
            END""")
    is_due = F.expr(f"(pcms_mkdn = 'Y' OR start_date <= DATE '{run_date}') IS TRUE")
    return timed.withColumn("start_date", start_date).withColumn("due", is_due)


def move_to_fab_flag(timed: DataFrame, run_date: date) -> DataFrame:
    """Add move_to_fab: 'Y' for seasonal products that enter clearance early, else 'N'."""
    is_early = (
        f"{_RECEIVED_BY_PIVOT} AND {_READY} < {_PIVOT} AND {_PIVOT} > DATE '{run_date}'"
    )
    flag = F.expr(
        f"if(merch_type = 'SEA' AND (pcms_mkdn = 'Y' OR {is_early}), 'Y', 'N')"
    )
    return timed.withColumn("move_to_fab", flag)


def plan_end_dates(started: DataFrame, run_date: date, max_plan_days: int) -> DataFrame:
    """Add the raw end_date to due rows: start plus duration for FAB timing, else the outdate."""
    end_date = F.expr(
        "if(merch_type = 'FAB' OR move_to_fab = 'Y', date_add(start_date, dur_days), outdate)"
    )
    max_end_date = F.lit(run_date + timedelta(days=max_plan_days))
    # least() skips nulls, so without the null check a missing end date would become max_end_date.
    return started.withColumn(
        "end_date",
        F.when(F.col("due") & end_date.isNotNull(), F.least(end_date, max_end_date)),
    )


def flag_cluster_conflicts(
    due_rows: DataFrame, overlapping_groups: DataFrame
) -> DataFrame:
    """Add the in_conflict and kept flags to due rows.

    A row is in conflict if its product is also due in another group that shares a cluster with
    its own. A conflicting row is kept only if no due row for the product has a better rank.
    """
    window = Window.partitionBy(*PRODUCT_KEYS)
    due_groups = F.collect_set("cluster_group_id").over(window)
    return (
        due_rows.withColumns(
            {"_due_groups": due_groups, "_best_rank": F.min("rank").over(window)}
        )
        .join(overlapping_groups, "cluster_group_id", "left")
        .withColumn(
            "in_conflict", F.expr("arrays_overlap(overlaps, _due_groups) IS TRUE")
        )
        .withColumn("kept", F.expr("(in_conflict AND rank > _best_rank) IS NOT TRUE"))
        .drop("overlaps", "_due_groups", "_best_rank")
    )


def in_slices(slices: Collection[Slice]) -> Column:
    """Return a null-safe predicate for rows whose merchandise type and season match any slice."""
    conditions = (
        F.col("merch_type").eqNullSafe(merch_type)
        & F.col("season_code").eqNullSafe(season)
        for merch_type, season in slices
    )
    return reduce(or_, conditions, F.lit(False))


def moving_products(selected_products: DataFrame) -> DataFrame:
    """Return move queue rows for this week's selected products that are flagged move_to_fab."""
    return (
        selected_products.filter("move_to_fab = 'Y'")
        .select(*PRODUCT_KEYS, *SLICE_KEYS)
        .distinct()
    )

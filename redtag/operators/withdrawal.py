"""Withdraw members and entire plans that should no longer be priced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import IS_OPEN, NOT_COMPLETE, NOT_WITHDRAWN
from redtag.keys import GEO_PROD, PLAN_KEYS, PRODUCT_STORE_KEYS
from redtag.operators.joins import (
    filter_by_keys,
    flag_matches,
    semi_join,
    select_join_keys,
    lookup,
    split_by_keys,
)
from redtag.operators.updates import withdraw_where
from redtag.sources.scratch import work_table


def filter_active_members(members: DataFrame, headers: DataFrame) -> DataFrame:
    """Return non-withdrawn members of incomplete plans. Only these can trigger a withdrawal."""
    return members.filter(NOT_WITHDRAWN).join(
        headers.filter(NOT_COMPLETE), list(PLAN_KEYS), "left_semi"
    )


def planned_exclusions(
    members: DataFrame, excluded: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return one row per plan and excluded member style, with a has_other_style flag.

    The flag is true if stores still stock another style in the plan. Comparing against the min and
    max stocked style avoids a self-join on members. Few plans are affected, so their members are
    materialized and used to filter the snapshot before it is shuffled.
    """
    exclusions = (
        filter_by_keys(members, select_join_keys(excluded, ["style"]))
        .select(*PLAN_KEYS, "style")
        .distinct()
    )
    exclusions = work_table(exclusions, "planned_exclusions")
    affected_members = filter_by_keys(
        members, select_join_keys(exclusions, PLAN_KEYS)
    ).select(*PLAN_KEYS, *GEO_PROD, "style")
    affected_members = work_table(affected_members, "members_in_question")
    stocked, _ = split_by_keys(
        snapshot.filter("status <> 'INACTIVE'"), affected_members, ["prod_id"]
    )
    stocked = filter_by_keys(stocked, affected_members.select(*GEO_PROD))
    style_bounds = (
        filter_by_keys(affected_members, stocked.select(*GEO_PROD).distinct())
        .groupBy(*PLAN_KEYS)
        .agg(F.min("style").alias("least"), F.max("style").alias("greatest"))
    )
    return lookup(exclusions, style_bounds, PLAN_KEYS).selectExpr(
        *exclusions.columns,
        "(style <> least OR style <> greatest) IS TRUE AS has_other_style",
    )


def excluded_styles(styles: DataFrame) -> DataFrame:
    """Return the styles on the exclusion list."""
    return styles.filter("mdo_exclude = 'Y'").select("style")


def withdraw_held_members(
    members: DataFrame, headers: DataFrame, holds: DataFrame
) -> DataFrame:
    """Withdraw all members of a held product-store pair if at least one is still active.

    Fully withdrawn pairs are skipped, so the same removal isn't sent every week.
    """
    active_held = filter_active_members(
        filter_by_keys(members, holds.select(*PRODUCT_STORE_KEYS)), headers
    )
    flagged = flag_matches(members, active_held, PRODUCT_STORE_KEYS, "_held")
    return withdraw_where(flagged, F.col("_held")).drop("_held")


def withdraw_excluded_members(
    members: DataFrame, headers: DataFrame, excluded: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Withdraw the members of excluded styles from plans that have another style to price.

    Plans with no other style are picked up by `find_obsolete_plans` and withdrawn as a whole.
    """
    return withdraw_exclusions(
        members, headers, planned_exclusions(members, excluded, snapshot)
    )


def withdraw_exclusions(
    members: DataFrame, headers: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Withdraw the members of excluded styles using precomputed `planned_exclusions`.

    ``members`` must include every member of those styles.
    """
    active_excluded = filter_active_members(
        members.join(exclusions, "style", "left_semi"), headers
    )
    to_withdraw = semi_join(
        exclusions.filter("has_other_style"), active_excluded, ["style"]
    )
    flagged = flag_matches(members, to_withdraw, (*PLAN_KEYS, "style"), "_leaving")
    return withdraw_where(flagged, F.col("_leaving")).drop("_leaving")


def withdraw_clearance_members(
    members: DataFrame, clearance_stores: DataFrame
) -> DataFrame:
    """Withdraw the open members in stores that have become clearance stores."""
    flagged = flag_matches(members, clearance_stores, ["store"], "_clearance")
    return withdraw_where(flagged, F.expr(f"_clearance AND {IS_OPEN}")).drop(
        "_clearance"
    )


def find_obsolete_plans(
    members: DataFrame, holds: DataFrame, excluded: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return the names of plans with nothing left to price, with a flag for each reason.

    all_withdrawn: at least one member is on hold and all members are withdrawn. only_excluded: the
    plan has an excluded style, and stores stock none of its other styles.

    Held members are filtered down to a small set, and non-withdrawn members are partially
    aggregated per plan during the scan. This avoids shuffling the member table, regardless of the
    number of holds.
    """
    exclusion_flags = planned_exclusions(members, excluded, snapshot).selectExpr(
        *PLAN_KEYS, "NOT has_other_style AS alone"
    )
    hold_flags = filter_by_keys(members, holds.select(*PRODUCT_STORE_KEYS)).selectExpr(
        *PLAN_KEYS, "true AS held"
    )
    return (
        members.select(*PLAN_KEYS, "action_cd")
        .unionByName(hold_flags, allowMissingColumns=True)
        .unionByName(exclusion_flags, allowMissingColumns=True)
        .groupBy(*PLAN_KEYS)
        .agg(
            F.expr(
                f"count_if(held) > 0 AND count_if({NOT_WITHDRAWN}) = 0 AS all_withdrawn"
            ),
            F.expr("count_if(alone) > 0 AS only_excluded"),
        )
        .filter("all_withdrawn OR only_excluded")
    )


def withdraw_plans(headers: DataFrame, plan_names: DataFrame) -> DataFrame:
    """Withdraw the open headers that match ``plan_names``."""
    flagged = flag_matches(headers, plan_names, PLAN_KEYS, "_dead")
    return withdraw_where(flagged, F.expr(f"_dead AND {IS_OPEN}")).drop("_dead")

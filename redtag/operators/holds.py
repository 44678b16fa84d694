"""Holds exclude a pair that left clearance or went off sale from new plans until its plan ends."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import IS_COMPLETE, IS_SENT, ON_SALE
from redtag.keys import GEO_PROD, PAIR_KEYS, PLAN_KEYS, PRODUCT_STORE_KEYS
from redtag.operators.joins import lookup, anti_join
from redtag.operators.layout import repartition_for_grouping

WEEK = timedelta(days=7)


def status_score() -> Column:
    """Score a snapshot row's status: 1 at full price, 2 in clearance, 0 if not on sale."""
    return F.expr(
        "CASE status WHEN 'ACTIVE' THEN 1L WHEN 'CLEARANCE' THEN 2L ELSE 0L END"
    )


def find_score_drops(scores: DataFrame, as_of_date: date | Column) -> DataFrame:
    """Return the pairs whose total score on ``as_of_date`` is lower than a week earlier.

    ``scores`` may have any number of rows per snapshot_dt and pair. A single aggregation over both
    weeks avoids an outer join of two snapshots and treats null ids as equal.
    """

    def sum_scores(snapshot_dt: Column) -> Column:
        return F.sum(
            F.when(F.col("snapshot_dt") == snapshot_dt, F.col("score")).otherwise(0)
        )

    today = F.lit(as_of_date)
    week_ago = F.date_sub(today, WEEK.days)
    return (
        scores.groupBy(*PAIR_KEYS)
        .agg(
            sum_scores(week_ago).alias("old_status"),
            sum_scores(today).alias("new_status"),
        )
        .filter("new_status < old_status")
        .select(today.alias("snapshot_dt"), "*")
    )


def status_regressions(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Return pairs that reverted to full price, became inactive or disappeared since last week."""
    scores = (
        snapshots.filter(F.col("snapshot_dt").isin(run_date - WEEK, run_date))
        .filter(ON_SALE)
        .withColumn("score", status_score())
    )
    return find_score_drops(repartition_for_grouping(scores, PAIR_KEYS), run_date).drop(
        "snapshot_dt"
    )


def get_hold_candidates(holds: DataFrame, regressions: DataFrame) -> DataFrame:
    """Union the product-store keys of holds and regressions, flagging the latter as regressed."""
    held_keys = holds.selectExpr(*PRODUCT_STORE_KEYS, "false AS regressed")
    return held_keys.unionByName(
        regressions.selectExpr(*PRODUCT_STORE_KEYS, "true AS regressed")
    )


def release_holds(holds: DataFrame, member_archive: DataFrame) -> DataFrame:
    """Drop the holds that match a completed member in the archive."""
    return anti_join(holds, member_archive.filter(IS_COMPLETE), GEO_PROD)


def record_holds(
    holds: DataFrame,
    regressions: DataFrame,
    members: DataFrame,
    headers: DataFrame,
    run_date: date,
) -> DataFrame:
    """Build holds, expiring at plan end, for sent members that regressed and have no hold yet."""
    new_hold_keys = (
        regressions.selectExpr(*PRODUCT_STORE_KEYS, "false AS held")
        .unionByName(holds.selectExpr(*PRODUCT_STORE_KEYS, "true AS held"))
        .groupBy(*PRODUCT_STORE_KEYS)
        .agg(F.bool_or("held").alias("held"))
        .filter("NOT held")
    )
    regressed = lookup(
        members.filter(IS_SENT), new_hold_keys, PRODUCT_STORE_KEYS, "left_semi"
    )
    return (
        lookup(
            regressed,
            headers.select(*PLAN_KEYS, "end_dt").distinct(),
            PLAN_KEYS,
            "inner",
        )
        .select(*PAIR_KEYS, "end_dt", F.lit(run_date).alias("update_dt"))
        .distinct()
    )

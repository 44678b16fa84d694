"""Plan retention lifecycle: plans are completed, then archived, then erased."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import COMPLETE, IS_COMPLETE, NOT_COMPLETE
from redtag.keys import PLAN_KEYS
from redtag.operators.joins import lookup
from redtag.operators.updates import update_where

LIVE = "live"
ARCHIVED = "archived"
ERASED = "erased"


def complete_plans(headers: DataFrame, run_date: date) -> DataFrame:
    """Mark the headers whose end date has passed as complete, as of the run date."""
    return update_where(
        headers, F.col("end_dt") < run_date, status=COMPLETE, update_dt=run_date
    )


def get_retention_actions(
    headers: DataFrame,
    header_archive: DataFrame,
    run_date: date,
    archive_after_days: int,
    erase_after_days: int,
) -> DataFrame:
    """Return retention flags for each plan name that is complete or due to be erased.

    - complete: a live header is complete.
    - archive: a complete live header ended before the archive cutoff.
    - erase: a header that is archived, or about to be, ended on or before the erase cutoff.

    Computing all three per plan name lets the large member table be routed with a single join.
    """
    archive_cutoff = run_date - timedelta(days=archive_after_days)
    is_expired = f"end_dt <= DATE '{run_date - timedelta(days=erase_after_days)}'"
    columns = (*PLAN_KEYS, "status", "end_dt")
    return (
        headers.selectExpr(*columns, "true AS live")
        .unionByName(header_archive.selectExpr(*columns, "false AS live"))
        .groupBy(*PLAN_KEYS)
        .agg(
            F.expr(f"bool_or(live AND {IS_COMPLETE}) AS complete"),
            F.expr(
                f"bool_or(live AND {IS_COMPLETE} AND end_dt < DATE '{archive_cutoff}') archive"
            ),
            F.expr(f"bool_or(live AND {is_expired}) AS live_expired"),
            F.expr(f"bool_or(NOT live AND {is_expired}) AS archive_expired"),
        )
        .selectExpr(
            *PLAN_KEYS,
            "complete",
            "archive",
            "archive_expired OR (archive AND live_expired) AS erase",
        )
        .filter("complete OR erase")
    )


def _route_rows(
    live: DataFrame, archive: DataFrame | None, actions: DataFrame
) -> DataFrame:
    df = live.withColumn("was_live", F.lit(True))
    if archive is not None:
        archived = archive.withColumn("was_live", F.lit(False))
        df = df.unionByName(archived, allowMissingColumns=True)
    destination = F.expr(
        f"if(archive OR NOT was_live, if(erase, '{ERASED}', '{ARCHIVED}'), '{LIVE}')"
    )
    return (
        lookup(df, actions, PLAN_KEYS)
        .withColumn("place", destination)
        .drop("archive", "erase")
    )


def route_headers(
    headers: DataFrame, header_archive: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return all live and archived headers, with their destination in ``place``."""
    return _route_rows(headers, header_archive, actions).drop("was_live", "complete")


def route_members(
    members: DataFrame, archive: DataFrame | None, actions: DataFrame
) -> DataFrame:
    """Return all live and archived members, with their destination in ``place``.

    Incomplete live members of a complete plan are set to complete and flagged as just_completed.
    """
    routed = _route_rows(members, archive, actions).withColumn(
        "just_completed", F.expr(f"(was_live AND complete AND {NOT_COMPLETE}) IS TRUE")
    )
    updated = update_where(routed, F.col("just_completed"), status=COMPLETE)
    return updated.drop("was_live", "complete")


def select_by_destination(
    routed: DataFrame, destination: str, columns: tuple[str, ...]
) -> DataFrame:
    """Select the given columns from the rows routed to ``destination``."""
    return routed.filter(F.col("place") == destination).selectExpr(*columns)


def count_by_destination(
    routed_headers: DataFrame, routed_members: DataFrame
) -> DataFrame:
    """Count headers and members per plan name and destination."""
    return (
        routed_headers.selectExpr(*PLAN_KEYS, "place", "true AS is_header")
        .unionByName(
            routed_members.selectExpr(*PLAN_KEYS, "place", "false AS is_header")
        )
        .groupBy(*PLAN_KEYS, "place")
        .agg(
            F.expr("count_if(is_header) AS header_cnt"),
            F.expr("count_if(NOT is_header) AS member_cnt"),
        )
    )

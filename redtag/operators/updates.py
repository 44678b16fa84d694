"""Row-level updates, expressed as transformations that return a new version of the table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import (
    IS_SENT,
    IS_WAITING,
    NOT_WITHDRAWN,
    REMOVE,
    SENT,
    UPDATE,
    WAITING,
)
from redtag.keys import PLAN_KEYS
from redtag.operators.calendar import with_periods
from redtag.operators.joins import flag_matches, lookup

IS_UPDATABLE = f"({NOT_WITHDRAWN} AND ({IS_WAITING} OR {IS_SENT}))"


def update_where(df: DataFrame, condition: Column, **values) -> DataFrame:
    """Set columns where the condition is true. Rows where it is false or null are unchanged."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def withdraw_where(df: DataFrame, condition: Column) -> DataFrame:
    """Soft-delete matching headers or members, keeping the rows so the removal can be sent."""
    return update_where(df, condition, action_cd=REMOVE, status=WAITING)


def mark_sent(df: DataFrame) -> DataFrame:
    """Mark the waiting headers or members as sent."""
    return update_where(df, F.expr(IS_WAITING), status=SENT)


def changed_periods(
    headers: DataFrame,
    calendar: DataFrame,
    business_date: date,
    fixed: DataFrame | None = None,
) -> DataFrame:
    """Return new_periods for running forced-markdown plans whose stored period string is stale."""
    running_plans = headers.filter(
        f"force_markdn_week IS NOT NULL AND {IS_UPDATABLE}"
    ).filter(F.col("end_dt") > business_date)
    new_periods = F.expr(
        "max(if(new_periods <> allowed_markdn_periods, new_periods, NULL))"
    )
    return (
        with_periods(running_plans, calendar, fixed=fixed)
        .groupBy(*PLAN_KEYS)
        .agg(new_periods.alias("new_periods"))
        .filter("new_periods IS NOT NULL")
    )


def resend_headers(headers: DataFrame, changed_plans: DataFrame) -> DataFrame:
    """Apply the new periods to all headers of the changed plans and queue them as updates."""
    new_periods = F.col("new_periods")
    return update_where(
        lookup(headers, changed_plans, PLAN_KEYS),
        new_periods.isNotNull(),
        allowed_markdn_periods=new_periods,
        action_cd=UPDATE,
        status=WAITING,
    ).drop("new_periods")


def resend_members(members: DataFrame, changed_plans: DataFrame) -> DataFrame:
    """Queue the running members of the changed plans as updates."""
    flagged = flag_matches(members, changed_plans, PLAN_KEYS, "_changed")
    needs_resend = F.expr(f"_changed AND {IS_UPDATABLE}")
    return update_where(flagged, needs_resend, action_cd=UPDATE, status=WAITING).drop(
        "_changed"
    )

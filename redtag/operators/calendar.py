"""Fiscal calendar operators: week lookups, outdates, new stores and approved markdown weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.functions.fiscal import fiscal_month, week_label
from redtag.functions.periods import delayed_periods, forced_periods
from redtag.operators.joins import broadcast_if_small, join_small, lookup


def with_fiscal_week(df: DataFrame, date_col: str, weeks: DataFrame) -> DataFrame:
    """Add the columns of the latest week containing ``date_col``, or nulls if no week matches.

    Weeks are exploded to one row per day, which turns the range join into an equi-join.
    """
    week_by_day = (
        weeks.filter("bow_date <= eow_date")
        .selectExpr(
            "struct(*) AS week", "explode(sequence(bow_date, eow_date)) AS _day"
        )
        .groupBy("_day")
        .agg(F.max_by("week", "week.bow_date").alias("week"))
        .select("_day", "week.*")
    )
    keyed_df = df.withColumn("_day", F.col(date_col).cast("date"))
    return keyed_df.join(broadcast_if_small(week_by_day), "_day", "left").drop("_day")


def add_fiscal_week_label(
    df: DataFrame, date_col: str, calendar: DataFrame
) -> DataFrame:
    """Add the bow_date, week_no and YYMMW fiscal_label of the week containing ``date_col``."""
    weeks = calendar.select(
        "bow_date", "eow_date", "week_no", week_label().alias("fiscal_label")
    )
    return with_fiscal_week(df, date_col, weeks).drop("eow_date")


def get_run_week_label(calendar: DataFrame, run_date: date) -> Column:
    """Return the run week's YYMMW label as a scalar subquery, or null if outside the calendar."""
    run_week = calendar.filter(
        F.lit(run_date).between(F.col("bow_date"), F.col("eow_date"))
    )
    return run_week.agg(F.max_by(week_label(), "bow_date")).scalar()


def get_next_outdates(calendar: DataFrame, run_date: date) -> DataFrame:
    """Return the first eow_date on or after the run date, per fiscal month and week of month."""
    return (
        calendar.filter(F.col("eow_date") >= run_date)
        .groupBy(
            fiscal_month().alias("fiscal_month_outdate"),
            F.col("week_no").alias("fiscal_week_outdate"),
        )
        .agg(F.min("eow_date").alias("outdate"))
    )


def new_stores(
    stores: DataFrame, calendar: DataFrame, as_of_date: date, lookback_days: int
) -> DataFrame:
    """Return the stores in their opening grace period, with its end date as new_store_eod.

    The period runs to the end of the opening month, or to the end of the next month if the store
    opened in the last two weeks of a month.
    """
    next_month_ends = (
        calendar.agg(F.array_sort(F.collect_set("eom_date")).alias("ends"))
        .selectExpr("ends", "posexplode(ends) AS (pos, eom_date)")
        .selectExpr("eom_date", "get(ends, pos + 1) AS next_eom_date")
    )
    month_window = Window.partitionBy("year_no", "half_no", "month_no")
    weeks = (
        calendar.withColumn("month_weeks", F.max("week_no").over(month_window))
        .transform(join_small, next_month_ends, ["eom_date"])
        .selectExpr(
            "bow_date",
            "eow_date",
            """CASE WHEN month_weeks IN (4, 5)
                    THEN if(week_no <= month_weeks - 2, eom_date, next_eom_date)
               END AS new_store_eod""",
        )
    )
    recent_stores = stores.filter("loc_type = 'S' AND store_close_date IS NULL").filter(
        F.col("store_open_date") > as_of_date - timedelta(days=lookback_days)
    )
    return (
        with_fiscal_week(recent_stores, "store_open_date", weeks)
        .filter(F.col("new_store_eod") >= as_of_date)
        .select("store", "store_open_date", "new_store_eod")
    )


def get_approval_weeks(calendar: DataFrame) -> DataFrame:
    """Aggregate approvals by merchandise group and week. A week is approved if any entry is."""
    return (
        calendar.withColumn("date_yy_mm", week_label())
        .selectExpr(
            "bow_date", "eow_date", "week_no", "date_yy_mm", "inline(approvals)"
        )
        .groupBy("group_no", "bow_date", "eow_date", "week_no", "date_yy_mm")
        .agg(F.expr("bool_or(app_flg <=> 1) AS approved"))
    )


def snap_to_approval_week(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Snap end_date to the end of the group's latest approved week starting on or before it.

    Adds end_dt, week_no and the week label date_yy_mm. Rows with no matching week are dropped.
    Each approved week is valid until the next, so this as-of join doesn't need to aggregate ``df``.
    """
    group_window = Window.partitionBy("group_no").orderBy("bow_date")
    approval_intervals = (
        get_approval_weeks(calendar)
        .filter("approved")
        .withColumn("_next_bow", F.lead("bow_date").over(group_window))
        .selectExpr(
            "group_no AS _group_no",
            "bow_date AS _bow",
            "_next_bow",
            "date_add(bow_date, 6) AS end_dt",
            "week_no",
            "date_yy_mm",
        )
    )
    join_condition = F.expr(
        "group_no = _group_no AND end_date >= _bow AND (_next_bow IS NULL OR end_date < _next_bow)"
    )
    return df.join(broadcast_if_small(approval_intervals), join_condition).drop(
        "_group_no", "_bow", "_next_bow"
    )


def with_periods(
    plans: DataFrame,
    calendar: DataFrame,
    delay_weeks: int = 0,
    fixed: DataFrame | None = None,
) -> DataFrame:
    """Add new_periods: a '1' or '0' for each of the group's weeks from start_dt to end_dt.

    A plan's force_markdn_week is set to '2'. If it has none, its first ``delay_weeks`` are set to
    '0'. The string is null if none of the weeks has an approval entry in the calendar.

    ``fixed`` overrides the calendar. It has one row of ``periods`` per group_no, start_dt, end_dt
    and force_markdn_week. Plans with a matching row skip the scan of the calendar weeks.
    """
    group_weeks = (
        get_approval_weeks(calendar)
        .groupBy("group_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(bow_date, eow_date, approved))) AS _weeks"
            )
        )
    )
    approved_periods = F.expr("""nullif(array_join(transform(
               filter(_weeks, week -> week.bow_date <= end_dt AND week.eow_date >= start_dt),
               week -> if(week.approved, '1', '0')), ''), '')""")
    base_periods = F.col("_approved")
    forced_week = F.col("force_markdn_week")
    periods = F.when(
        forced_week.isNull(), delayed_periods(base_periods, delay_weeks)
    ).otherwise(forced_periods(base_periods, forced_week))
    if fixed is not None:
        join_keys = ("group_no", "start_dt", "end_dt", "force_markdn_week")
        fixed_periods = fixed.select(*join_keys, F.struct("periods").alias("_fixed"))
        plans = lookup(
            plans, broadcast_if_small(fixed_periods), join_keys, nulls_alike=True
        )
        approved_periods = F.when(F.isnull("_fixed"), approved_periods)
        periods = F.when(F.isnull("_fixed"), periods).otherwise(F.col("_fixed.periods"))
    return (
        plans.join(broadcast_if_small(group_weeks), "group_no", "left")
        .withColumn("_approved", approved_periods)
        .withColumn("new_periods", periods)
        .drop("_weeks", "_approved", "_fixed")
    )

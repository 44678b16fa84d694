from datetime import date

import pytest
from pyspark.sql import functions as F

from redtag.functions.periods import delayed_periods, forced_periods
from redtag.operators import calendar
from tests.support import (
    RUN_DATE,
    bag,
    collect_by_key,
    run_date_plus,
    fiscal_weeks,
    create_df,
    table,
)


@pytest.fixture(scope="module")
def weeks(spark):
    return table(spark, "fiscal_weeks", *fiscal_weeks())


def test_fiscal_labels_use_calendar_year_in_january(spark, weeks):
    dates = [RUN_DATE, date(2001, 1, 10), date(2001, 1, 28), date(1990, 1, 1), None]
    labelled_df = calendar.add_fiscal_week_label(
        create_df(spark, "d date", *zip(dates)), "d", weeks
    )
    assert collect_by_key(labelled_df, "d", "fiscal_label") == dict(
        zip(dates, ["01062", "01012", "01021", None, None])
    )


def test_date_in_overlapping_weeks_maps_to_latest_week(spark):
    overlapping_week = {**fiscal_weeks()[0], "eow_date": run_date_plus(100)}
    weeks_df = table(spark, "fiscal_weeks", overlapping_week, *fiscal_weeks()[1:])
    labelled_df = calendar.add_fiscal_week_label(
        create_df(spark, "d date", (RUN_DATE,)), "d", weeks_df
    )
    labels_df = labelled_df.select(
        "fiscal_label", calendar.get_run_week_label(weeks_df, RUN_DATE)
    )
    assert bag(labels_df) == bag([("01062", "01062")])


def test_past_outdate_rolls_over_to_next_year(weeks):
    outdates_df = calendar.get_next_outdates(weeks, RUN_DATE).filter(
        "fiscal_month_outdate = 5"
    )
    outdate_by_week = collect_by_key(outdates_df, "fiscal_week_outdate", "outdate")
    assert (outdate_by_week[1], outdate_by_week[2]) == (
        date(2002, 6, 1),
        date(2001, 6, 9),
    )


def test_new_store_grace_period_extends_to_next_month_only_for_late_openings(
    spark, weeks
):
    stores_df = table(
        spark,
        "store_master",
        (1, "S", date(2001, 5, 8)),
        (2, "S", date(2001, 5, 15)),
        (3, "S", date(2001, 6, 16)),
        (4, "S", date(2001, 6, 17)),
        (5, "S", date(2001, 5, 15), run_date_plus(-1)),
        (6, "W", date(2001, 5, 15)),
        (7, "S", date(2020, 1, 1)),
        (8, "S", None),
    )
    assert collect_by_key(
        calendar.new_stores(stores_df, weeks, RUN_DATE, 60), "store", "new_store_eod"
    ) == {
        2: date(2001, 6, 30),
        3: date(2001, 6, 30),
        4: date(2001, 7, 28),
    }


def test_end_date_snaps_to_latest_approved_week_starting_on_or_before_it(spark, weeks):
    end_date = date(2001, 8, 6)
    end_dates_df = create_df(
        spark,
        "id int, group_no int, end_date date",
        (1, 1, end_date),
        (2, 2, end_date),
        (3, 1, date(2030, 1, 1)),
        (4, 9, end_date),
        (5, 1, None),
        (6, 1, date(1999, 1, 1)),
    )
    assert collect_by_key(
        calendar.snap_to_approval_week(end_dates_df, weeks),
        "id",
        "end_dt",
        "date_yy_mm",
    ) == {
        1: (date(2001, 8, 11), "01082"),
        2: (date(2001, 8, 4), "01081"),
        3: (date(2003, 1, 25), "03014"),
    }


def test_periods_have_one_character_per_week_unless_overridden(spark, weeks):
    key_schema = "group_no int, start_dt date, end_dt date, force_markdn_week int"
    plans_df = create_df(
        spark,
        f"id int, {key_schema}",
        (1, 1, RUN_DATE, run_date_plus(20)),
        (2, 2, RUN_DATE, run_date_plus(19)),
        (3, 2, RUN_DATE, run_date_plus(19), 3),
        (4, 9, RUN_DATE, run_date_plus(20)),
        (5, 1, None, run_date_plus(20)),
        (6, 1, RUN_DATE, run_date_plus(99)),
    )
    fixed_periods_df = create_df(
        spark, f"periods string, {key_schema}", ("own", 1, RUN_DATE, run_date_plus(99))
    )
    periods = collect_by_key(
        calendar.with_periods(plans_df, weeks, 1, fixed_periods_df), "id", "new_periods"
    )
    assert periods == {1: "0101", 2: "001", 3: "102", 4: None, 5: None, 6: "own"}


def test_forced_and_delayed_periods_preserve_length(spark):
    cases = [("1111", 3), ("1111", 5), ("1111", 0), ("1111", -1), ("1", 1), (None, 1)]
    periods_df = create_df(spark, "base string, week int", *cases).select(
        forced_periods(F.col("base"), F.col("week")), delayed_periods(F.col("base"), 2)
    )
    assert bag(periods_df) == bag(
        [("1121", "0011"), *[("1111", "0011")] * 3, ("2", "0"), (None, None)]
    )

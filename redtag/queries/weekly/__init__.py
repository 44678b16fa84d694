"""Dry runs of the full weekly cycle."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.plans import weekly
from redtag.queries.context import DEFAULT_RUN_DATE, create_dry_run_folders


def weekly_run(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run one full cycle and return each live plan with a summary of its exports."""
    run = weekly.weekly_run(spark, input_dir, *create_dry_run_folders(spark), run_date)
    return weekly.summarize_week(run)


def weekly_run_restart(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Interrupt a cycle at its worst-case failure point, resume it and return the live members."""
    folders = create_dry_run_folders(spark)
    run = weekly.rehearse_recovery(spark, input_dir, *folders, run_date)
    return weekly.read_final_table(run, "members")


def weekly_catch_up(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    missed_weeks: int = 1,
) -> DataFrame:
    """Backfill missed weeks, run the current week and return the live plans after each cycle."""
    start_date = run_date - timedelta(weeks=missed_weeks)
    folders = create_dry_run_folders(spark)
    summaries = (
        weekly.summarize_week(run).select(F.lit(run.date).alias("run_date"), "*")
        for run in weekly.backfill(spark, input_dir, *folders, start_date, run_date)
    )
    return reduce(DataFrame.unionByName, summaries)

"""Helpers that set up the execution context for queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from redtag.config import PlannerConfig
from redtag.plans.run import Run
from redtag.plans.week import PlanningWeek
from redtag.sources.inputs import InputTables
from redtag.sources.scratch import scratch_folder

DEFAULT_RUN_DATE = date(2001, 6, 4)


def build_planning_week(
    spark: SparkSession,
    input_dir: str,
    run_date: date,
    config: PlannerConfig = PlannerConfig(),
) -> PlanningWeek:
    """Build the week's dataflow from the state and settings in the input directory."""
    return PlanningWeek(InputTables(spark, input_dir), run_date, config)


def create_dry_run_folders(spark: SparkSession) -> tuple[str, str]:
    """Return fresh state and output directory paths for a dry run."""
    root = scratch_folder(spark, "dry_run")
    return f"{root}/state", f"{root}/output"


def dry_run(spark: SparkSession, input_dir: str, run_date: date) -> Run:
    """Create a run that starts from the state in `input_dir` and writes to scratch directories."""
    return Run(spark, input_dir, *create_dry_run_folders(spark), run_date)

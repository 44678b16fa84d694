"""Item classification queries: season, plan group and merchandise type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from redtag.operators import explanations
from redtag.plans import planning
from redtag.queries.context import DEFAULT_RUN_DATE, dry_run, build_planning_week


def excluded_items(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the items excluded from planning by a list, text or date attribute."""
    return build_planning_week(spark, input_dir, run_date).exclusion_marks.distinct()


def item_attributes(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row per item that has a season, with its plan group and exclusion flag."""
    return build_planning_week(spark, input_dir, run_date).item_attributes


def sku_merch_types(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each SKU's merchandise type: receipt-based, seasonal or outdate-based timing."""
    return build_planning_week(spark, input_dir, run_date).typed_skus


def classify_items(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return every SKU with the type, season and plan group under which its product is planned."""
    run = dry_run(spark, input_dir, run_date)
    planning.classify_items(run)
    return run.state.read("classified_skus")


def season_disagreements(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return products whose SKUs conflict on type or season, with minority and majority values."""
    return explanations.find_season_conflicts(
        build_planning_week(spark, input_dir, run_date).typed_skus
    )


def classification_funnel(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize per department why SKUs are or aren't assigned a type and season for planning."""
    week = build_planning_week(spark, input_dir, run_date).keep(
        "item_attributes", "described_skus"
    )
    return explanations.build_classification_funnel(
        week.inputs.skus,
        week.item_attributes,
        week.described_skus,
        week.classified_skus,
    )

"""Model predictions for seasons, clearance entry and store clusters."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from redtag.models import clearance_entry, seasons, store_clusters
from redtag.operators.classification import get_season_attributes
from redtag.queries.context import DEFAULT_RUN_DATE
from redtag.sources.inputs import InputTables


def predict_missing_season(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each style's predicted season, along with its known season if its SKUs agree."""
    inputs = InputTables(spark, input_dir)
    attributes = get_season_attributes(
        inputs.table("item_udas"), inputs.setup("code_detail")
    )
    labels = seasons.get_known_seasons(attributes, inputs.skus)
    return seasons.predict_seasons(
        seasons.style_features(inputs.styles, labels, inputs.snapshots)
    )


def predict_clearance_entry(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the clearance probability and actual outcome for last week's full-price pairs."""
    snapshots = InputTables(spark, input_dir).snapshots
    return clearance_entry.predict_clearance_entry(
        snapshots, run_date - timedelta(weeks=1)
    )


def propose_store_clusters(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cluster stores by clearance profile, using the current number of clusters."""
    inputs = InputTables(spark, input_dir)
    profiles = store_clusters.build_store_profiles(
        inputs.snapshot(run_date), inputs.styles, inputs.classes, inputs.stores
    )
    num_clusters = store_clusters.count_existing_clusters(inputs.stores)
    return store_clusters.propose_clusters(profiles, num_clusters)

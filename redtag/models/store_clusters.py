"""Propose store clusters based on each store's clearance share per merchandise group."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import ON_SALE
from redtag.operators.joins import broadcast_if_small, lookup
from redtag.sources.scratch import materialize


def build_store_profiles(
    snapshot: DataFrame, styles: DataFrame, classes: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row per stocked store, with a profile of clearance shares by merchandise group."""
    class_groups = classes.filter("group_no IS NOT NULL").select(
        "dept", "class", "group_no"
    )
    style_groups = styles.join(broadcast_if_small(class_groups), ["dept", "class"])
    all_groups = class_groups.agg(F.sort_array(F.collect_set("group_no"))).scalar()
    counts = (
        snapshot.filter(ON_SALE)
        .groupBy("style", "store")
        .agg(
            F.count("*").alias("rows"), F.expr("count_if(status = 'CLEARANCE') AS cut")
        )
    )
    return (
        lookup(counts, style_groups.select("style", "group_no"), ["style"], "inner")
        .groupBy("store", "group_no")
        .agg(F.sum("rows").alias("rows"), F.sum("cut").alias("cut"))
        .groupBy("store")
        .agg(
            F.sum("rows").alias("row_cnt"),
            F.expr(
                "map_from_entries(collect_list(struct(group_no, cut / rows))) AS shares"
            ),
        )
        .join(broadcast_if_small(stores.select("store", "cluster_value")), "store")
        .withColumn("groups", all_groups)
        .selectExpr(
            "store",
            "cluster_value",
            "row_cnt",
            "transform(groups, no -> coalesce(try_element_at(shares, no), 0)) AS profile",
        )
    )


def count_existing_clusters(stores: DataFrame) -> int:
    """Return the current number of distinct store clusters, with a minimum of 1."""
    return max(1, stores.agg(F.count_distinct("cluster_value")).first()[0])


def propose_clusters(profiles: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """Run k-means and return each store's proposed_cluster (1 to k) and distance to its centroid."""
    # Seeded initialization is only reproducible if the row order is deterministic.
    profiles = materialize(profiles.orderBy("store"), "profiles")
    features = profiles.withColumn("features", array_to_vector("profile"))
    if k > 1 and not features.isEmpty():
        assignments = (
            KMeans(k=k, seed=seed, maxIter=100, tol=0.0)
            .fit(features)
            .transform(features)
        )
    else:
        assignments = features.withColumn("prediction", F.lit(0))
    centroids = assignments.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = "zip_with(profile, mean, (own, typical) -> pow(own - typical, 2))"
    return assignments.join(centroids, "prediction").selectExpr(
        "store",
        "cluster_value",
        "row_cnt",
        "prediction + 1 AS proposed_cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)) AS distance",
    )

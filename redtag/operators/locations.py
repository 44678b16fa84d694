"""Stores, their clusters, and the overlapping cluster groups that plans are built for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redtag.operators.joins import broadcast_if_small, join_small


def _get_group_clusters(cluster_groups: DataFrame) -> DataFrame:
    groups = cluster_groups.filter("cluster_group_id IS NOT NULL")
    clusters = groups.selectExpr(
        "cluster_group_id", "explode(cluster_values) AS cluster_value"
    )
    return clusters.filter("cluster_value IS NOT NULL").distinct()


def store_groups(stores: DataFrame, cluster_groups: DataFrame) -> DataFrame:
    """Return one row per store and cluster group that contains the store's cluster."""
    memberships = join_small(
        stores, _get_group_clusters(cluster_groups), ["cluster_value"]
    )
    return broadcast_if_small(memberships.select("store", "cluster_group_id"))


def get_group_names(cluster_groups: DataFrame) -> DataFrame:
    """Return one name per cluster group, taking the maximum if its records conflict."""
    name = F.max("cluster_group_name").alias("cluster_group_name")
    return broadcast_if_small(cluster_groups.groupBy("cluster_group_id").agg(name))


def find_overlapping_groups(cluster_groups: DataFrame) -> DataFrame:
    """Return one row per cluster group, with ``overlaps`` listing others that share a cluster."""
    group_ids = F.collect_set("cluster_group_id").over(
        Window.partitionBy("cluster_value")
    )
    other_ids = (
        "array_remove(array_distinct(flatten(collect_list(sharing))), cluster_group_id)"
    )
    return broadcast_if_small(
        _get_group_clusters(cluster_groups)
        .withColumn("sharing", group_ids)
        .groupBy("cluster_group_id")
        .agg(F.expr(f"{other_ids} AS overlaps"))
    )


def regular_stores(stores: DataFrame) -> DataFrame:
    """Return the stores eligible for planning: those with attributes and no clearance flag."""
    is_regular = "attributes IS NOT NULL AND coalesce(attributes.clearance_store, '') IN ('', 'N')"
    return broadcast_if_small(stores.filter(is_regular).select("store"))


def filter_clearance_stores(stores: DataFrame) -> DataFrame:
    """Return the clearance-only stores, which are priced outside the plans."""
    return broadcast_if_small(
        stores.filter("attributes.clearance_store = 'Y'").select("store")
    )


def filter_warehouses(stores: DataFrame) -> DataFrame:
    """Return the warehouse locations."""
    return broadcast_if_small(
        stores.filter("loc_type = 'W'").selectExpr("store AS loc")
    )

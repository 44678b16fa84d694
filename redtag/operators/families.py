"""Connected components (families) of nodes linked directly or transitively by shared keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import NOT_WITHDRAWN, all_present
from redtag.keys import GEO_PROD
from redtag.operators.joins import flag_matches, lookup
from redtag.sources.scratch import materialize


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("least"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return _deduplicate_edges(
        joined.selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect all lower neighbours of each node to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return _deduplicate_edges(
        joined.selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low <> least AS moved",
        )
    )


def find_connected_components(
    df: DataFrame, node_col: str, link_keys: Sequence[str]
) -> DataFrame:
    """Return one row per node, with ``family`` set to the minimum node in its component.

    Nodes are connected if they have rows with equal, non-null ``link_keys``. Each node gets an
    edge only to the minimum node for that key, so a hot key produces a star rather than a clique.
    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) then flatten a chain of length n in about log(n) iterations, without
    increasing the edge count.
    """
    links = df.filter(all_present(link_keys)).select(
        *link_keys, F.col(node_col).alias("high")
    )
    min_nodes = (
        links.groupBy(*link_keys)
        .agg(F.min("high").alias("low"), F.max("high").alias("greatest"))
        .filter("low < greatest")
    )
    edges = (
        lookup(links, min_nodes, link_keys, "inner")
        .filter("low < high")
        .select("high", "low")
    )
    edges = materialize(edges.distinct(), "edges")
    while True:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        if edges.filter("moved").isEmpty():
            break
    roots = edges.select(F.col("high").alias(node_col), "low")
    return lookup(df.select(node_col).distinct(), roots, [node_col]).select(
        node_col, F.coalesce("low", node_col).alias("family")
    )


def find_overlapping_plan_families(members: DataFrame) -> DataFrame:
    """Return the family name and size for each plan with active (non-withdrawn) members."""
    active_members = members.filter(f"mdo_plan_nm IS NOT NULL AND {NOT_WITHDRAWN}")
    plans = find_connected_components(active_members, "mdo_plan_nm", GEO_PROD)
    family_sizes = plans.groupBy("family").agg(F.count("*").alias("family_size"))
    return lookup(plans, family_sizes, ["family"]).withColumnRenamed(
        "family", "family_nm"
    )


def find_pack_linked_styles(
    pack_styles: DataFrame, blocked_styles: DataFrame
) -> DataFrame:
    """Return each pack style's family id and size, and whether stock blocks any style in it."""
    styles = find_connected_components(pack_styles, "style", ["pack_no"])
    family_stats = (
        flag_matches(styles, blocked_styles, ["style"], "blocked")
        .groupBy("family")
        .agg(
            F.count("*").alias("family_size"),
            F.bool_or("blocked").alias("family_blocked"),
        )
    )
    return lookup(styles, family_stats, ["family"]).withColumnRenamed(
        "family", "family_id"
    )

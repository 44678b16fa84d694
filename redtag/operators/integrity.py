"""Data integrity checks for input tables and stored plans."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import (
    IS_COMPLETE,
    IS_OPEN,
    NOT_COMPLETE,
    NOT_WITHDRAWN,
    all_present,
)
from redtag.keys import GEO_PROD, PLAN_KEYS, PRODUCT_STORE_KEYS
from redtag.operators.joins import count_found, semi_join, lookup

# Foreign key columns per table, mapped to the type of master record each must reference.
ID_COLUMNS = {
    "geo_prod": {"style": "STYLE", "loc": "store"},
    "item_master": {"style": "STYLE"},
    "item_udas": {"item": "item"},
    "price_changes": {"sku": "item", "store": "store"},
    "supply_lines": {"sku": "SKU"},
    "plan_members": {"style": "STYLE", "store": "store"},
}

# SQL for each finding's affected row count, evaluated over the totals per plan name.
_FINDING_COUNT_EXPRS = {
    "no_header": "if(header_cnt IS NULL, member_cnt, 0)",
    "no_members": "if(member_cnt IS NULL, header_cnt, 0)",
    "several_headers": "if(header_cnt > 1, header_cnt, 0)",
    "bad_dates": "bad_date_cnt",
    "repeated_members": "member_cnt - pair_cnt",
    "open_in_complete": "if(complete, open_cnt, 0)",
    "outside_cluster_group": "outside_cnt",
}


def unknown_ids(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each id in `ID_COLUMNS` that is missing from the master data, with its row count.

    Each table is scanned once, and ids are aggregated before the lookup.
    """

    def unpivot_ids(name: str) -> DataFrame:
        entries = [
            f"'{column}', '{kind}', {column}"
            for column, kind in ID_COLUMNS[name].items()
        ]
        return read_table(name).selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, kind, id)",
        )

    items = read_table("item_master").selectExpr("item AS id", "item_level")
    stores = read_table("store_master").selectExpr("store AS id", "true AS is_store")
    is_known = """CASE kind WHEN 'store' THEN is_store IS NOT NULL
                            WHEN 'item' THEN item_level IS NOT NULL
                            ELSE item_level <=> kind
                  END"""
    return (
        reduce(DataFrame.unionByName, map(unpivot_ids, ID_COLUMNS))
        .filter("id IS NOT NULL")
        .groupBy("table_name", "column_name", "kind", "id")
        .count()
        .join(stores, "id", "left")
        .join(items, "id", "left")
        .filter(f"NOT {is_known}")
        .selectExpr("table_name", "column_name", "id AS missing_id", "count AS row_cnt")
    )


def filter_running_members(
    members: DataFrame, headers: DataFrame, today: date
) -> DataFrame:
    """Return the non-withdrawn members of open plans that have not ended."""
    running_plans = headers.filter(IS_OPEN).filter(F.col("end_dt") >= today)
    return semi_join(members.filter(NOT_WITHDRAWN), running_plans, PLAN_KEYS)


def find_double_planned_geo_prods(running_members: DataFrame) -> DataFrame:
    """Return the pairs that belong to two or more running plans, with the sorted plan names.

    Duplicates are found by comparing the min and max plan name, so names are collected only for
    those pairs.
    """
    planned_pairs = running_members.filter(all_present(GEO_PROD)).select(
        *GEO_PROD, *PLAN_KEYS
    )
    duplicates = (
        planned_pairs.groupBy(*GEO_PROD)
        .agg(F.expr("min(mdo_plan_nm) < max(mdo_plan_nm) AS is_double"))
        .filter("is_double")
    )
    return (
        lookup(planned_pairs, duplicates, GEO_PROD, "left_semi")
        .groupBy(*GEO_PROD)
        .agg(F.expr("sort_array(collect_set(mdo_plan_nm)) AS plan_names"))
        .selectExpr(*GEO_PROD, "bigint(size(plan_names)) AS plan_cnt", "plan_names")
    )


def find_stale_holds(
    holds: DataFrame, active_members: DataFrame, today: date
) -> DataFrame:
    """Return product-store keys that have holds but no current one, with their active member count.

    Stale holds no longer exclude stock from new plans, but plan maintenance still withdraws it.
    """
    stale_holds = (
        holds.filter(all_present(PRODUCT_STORE_KEYS))
        .groupBy(*PRODUCT_STORE_KEYS)
        .agg(F.count("*").alias("hold_cnt"), F.max("end_dt").alias("last_end_dt"))
        .filter(F.col("last_end_dt").isNull() | (F.col("last_end_dt") < today))
    )
    return count_found(
        stale_holds, active_members, PRODUCT_STORE_KEYS, "members_at_risk"
    )


def check_plan_state_integrity(
    headers: DataFrame, members: DataFrame, store_groups: DataFrame
) -> DataFrame:
    """Return one row per plan name and integrity violation, with the affected row count."""
    member_totals = (
        members.join(
            store_groups.withColumn("listed", F.lit(True)),
            ["store", "cluster_group_id"],
            "left",
        )
        .groupBy(*PLAN_KEYS, *GEO_PROD)
        .agg(
            F.expr("count(*) AS member_cnt"),
            F.expr(f"count_if({NOT_COMPLETE}) AS open_cnt"),
            F.expr("count_if(listed IS NULL) AS outside_cnt"),
        )
        .groupBy(*PLAN_KEYS)
        .agg(
            F.count("*").alias("pair_cnt"),
            *(
                F.sum(name).alias(name)
                for name in ("member_cnt", "open_cnt", "outside_cnt")
            ),
        )
    )
    header_totals = headers.groupBy(*PLAN_KEYS).agg(
        F.expr("count(*) AS header_cnt"),
        F.expr("count(*) - count_if(start_dt < end_dt) AS bad_date_cnt"),
        F.expr(f"bool_or({IS_COMPLETE}) AS complete"),
    )
    return (
        member_totals.join(header_totals, list(PLAN_KEYS), "full")
        .selectExpr(
            *PLAN_KEYS,
            *(f"{sql} AS {finding}" for finding, sql in _FINDING_COUNT_EXPRS.items()),
        )
        .unpivot(list(PLAN_KEYS), list(_FINDING_COUNT_EXPRS), "finding", "row_cnt")
        .filter("row_cnt > 0")
    )

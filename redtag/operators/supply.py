"""Supply checks that delay markdowns based on open orders and warehouse stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.config import RunSettings
from redtag.operators.joins import broadcast_if_small, flag_matches, lookup


def get_pack_styles(supply: DataFrame, skus: DataFrame) -> DataFrame:
    """Return one row per pack and style with a SKU in that pack."""
    pack_skus = supply.filter("kind = 'PACK_SKU' AND pack_no IS NOT NULL").select(
        "pack_no", "sku"
    )
    joined = lookup(
        pack_skus.distinct(), skus.selectExpr("item AS sku", "style"), ["sku"], "inner"
    )
    return joined.select("pack_no", "style").distinct()


def style_stock(supply: DataFrame, skus: DataFrame) -> DataFrame:
    """Return each style's loose warehouse stock and the maximum stock of any pack containing it."""
    loose = supply.filter("kind = 'WH_STOCK' AND style IS NOT NULL").select(
        "style", "stock_on_hand"
    )
    pack_stock = (
        supply.filter("kind = 'PACK_STOCK'")
        .groupBy("pack_no")
        .agg(F.sum("stock_on_hand").alias("pack_stock"))
    )
    packed = lookup(
        get_pack_styles(supply, skus), pack_stock, ["pack_no"], "inner"
    ).drop("pack_no")
    return (
        loose.unionByName(packed, allowMissingColumns=True)
        .groupBy("style")
        .agg(
            F.expr("coalesce(sum(stock_on_hand), 0BD) AS wh_stock"),
            F.expr("max(pack_stock) AS max_pack_stock"),
        )
    )


def find_stock_blocked_styles(stock: DataFrame, threshold: int) -> DataFrame:
    """Return styles whose loose stock or maximum pack stock exceeds the threshold."""
    return stock.filter(
        (F.col("wh_stock") > threshold) | (F.col("max_pack_stock") > threshold)
    )


def aggregate_style_orders(
    supply: DataFrame, warehouses: DataFrame, cluster_groups: DataFrame
) -> DataFrame:
    """Collect the distinct first and last due weeks of each style's orders.

    Each ``dues`` entry holds its cluster group, or null if it applies to all groups, as warehouse
    orders do. The array size is bounded by the calendar and the known groups regardless of order
    volume, and candidates are never joined to individual orders.
    """
    known_groups = cluster_groups.selectExpr(
        "cluster_group_id", "true AS known"
    ).distinct()
    return (
        flag_matches(
            supply.filter("kind = 'ON_ORDER'"), warehouses, ["loc"], "to_warehouse"
        )
        .withColumn(
            "cluster_group_id", F.expr("if(to_warehouse, NULL, cluster_group_id)")
        )
        .join(broadcast_if_small(known_groups), "cluster_group_id", "left")
        .filter("cluster_group_id IS NULL OR known")
        .withColumn(
            "week", F.expr("explode(array(min_otb_eow_date, max_otb_eow_date))")
        )
        .filter("week IS NOT NULL")
        .groupBy("style")
        .agg(F.expr("collect_set(struct(cluster_group_id, week)) AS dues"))
    )


def style_supply(orders: DataFrame, blocked_styles: DataFrame) -> DataFrame:
    """Return one row per style with orders or excess stock, so candidates need only one join."""
    return orders.join(
        blocked_styles.selectExpr("style", "true AS stock_blocked"), "style", "full"
    )


def with_supply(candidates: DataFrame, supply: DataFrame) -> DataFrame:
    """Add stock_blocked and the due_weeks of the orders that apply to each candidate."""
    due_weeks = F.expr(
        "filter(dues, due -> coalesce(due.cluster_group_id = cluster_group_id, true)).week"
    )
    return (
        lookup(candidates, supply, ["style"])
        .withColumns(
            {
                "due_weeks": due_weeks,
                "stock_blocked": F.col("stock_blocked").isNotNull(),
            }
        )
        .drop("dues")
    )


def _is_order_blocked(settings: RunSettings, special_chain_id: int) -> Column:
    ready_date = "date_add(last_received, sell_days)"
    lookahead_weeks = (
        f"if(chain_id = {special_chain_id}, "
        f"{settings.special_chain_order_weeks}, {settings.order_weeks})"
    )
    cutoff = f"date_add({ready_date}, 7 * {lookahead_weeks})"
    return F.expr(f"""CASE merch_type
                WHEN 'FAB' THEN exists(due_weeks, due -> due >= {ready_date} AND due <= {cutoff})
                WHEN 'SEA' THEN array_max(due_weeks) > {ready_date}
            END IS TRUE""")


def apply_supply_checks(
    matches: DataFrame, settings: RunSettings, special_chain_id: int
) -> DataFrame:
    """Add the order_blocked and passes flags to rule matches. Requires the `with_supply` columns.

    FAB is blocked by orders due within the configured weeks from its ready date, and SEA by any
    order due after it. PSEA is calendar-driven and always passes, as do recently marked-down
    products.
    """
    passes = (
        "pcms_mkdn = 'Y' OR merch_type = 'PSEA' OR NOT (order_blocked OR stock_blocked)"
    )
    return (
        matches.withColumn(
            "order_blocked", _is_order_blocked(settings, special_chain_id)
        )
        .withColumn("passes", F.expr(passes))
        .drop("due_weeks")
    )

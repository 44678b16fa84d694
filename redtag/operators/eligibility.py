"""Determine which products are eligible to enter a plan this week, and in which stores.

The snapshot is by far the largest input, so it is shuffled only once, using `ProductPartitioning`.
It is then aggregated to pairs and enriched with store prices, product discounts and kill prices.
Receipt dates, late joins and new members reuse that partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.functions.conditions import ADD, IS_OPEN, ON_SALE, WAITING, all_present
from redtag.keys import (
    GEO_PROD,
    PAIR_KEYS,
    PLAN_KEYS,
    PLAN_GROUP_KEYS,
    PRODUCT_KEYS,
    PRODUCT_GROUP_KEYS,
    PRODUCT_STORE_KEYS,
)
from redtag.operators.joins import broadcast_if_small, lookup
from redtag.operators.layout import SHARD, ProductPartitioning, get_partition_columns
from redtag.operators.rules import filter_best_ranked, match_rules

_IS_NEW = "(introduced AND NOT is_member AND NOT is_held)"


def plannable_styles(items: DataFrame) -> DataFrame:
    """Return the styles that have SKUs, aren't replenished and aren't on the exclusion list."""
    return (
        items.groupBy(F.expr("if(item_level = 'STYLE', item, style) AS style"))
        .agg(F.expr("""bool_or(item_level = 'SKU')
                   AND bool_or(item_level = 'STYLE' AND repl_ind = 'N' AND NOT mdo_exclude <=> 'Y')
                   AS plannable"""))
        .filter("plannable")
        .select("style")
    )


def filter_plannable_rows(snapshot: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep snapshot rows that have all product keys and a store in ``stores``, of any status."""
    return snapshot.filter(all_present(PRODUCT_KEYS)).join(stores, "store", "left_semi")


def filter_plannable_pairs(pairs: DataFrame, styles: DataFrame) -> DataFrame:
    """Filter pairs or products to the given styles."""
    return lookup(pairs, styles, ["style"], "left_semi")


def summarize_pairs(
    snapshot: DataFrame,
    members: DataFrame,
    holds: DataFrame,
    run_date: date,
    partitioning: ProductPartitioning = ProductPartitioning(),
) -> DataFrame:
    """Aggregate the snapshot to one row per pair, with prices, receipt dates and four flags.

    on_sale and introduced come from the snapshot. is_member and is_held indicate whether a member
    or an active hold matches on all five pair keys. Members and holds are unioned into the same
    aggregation as the snapshot, which avoids two joins and makes the key comparison null-safe.
    """
    stock = snapshot.selectExpr(
        *PAIR_KEYS,
        f"({ON_SALE}) IS TRUE AS on_sale",
        f"({ON_SALE} AND insert_dt < DATE '{run_date}') IS TRUE AS introduced",
        "unit_retail",
        "coalesce(original_retail, 0BD) AS original_retail",
        f"if({ON_SALE}, date(first_received), NULL) AS first_received",
        f"if({ON_SALE}, date(last_received), NULL) AS last_received",
    )
    member_pairs = members.selectExpr(*PAIR_KEYS, "true AS is_member")
    held_pairs = holds.filter(F.col("end_dt") >= run_date).selectExpr(
        *PAIR_KEYS, "true AS is_held"
    )
    facts = stock.unionByName(member_pairs, allowMissingColumns=True)
    facts = facts.unionByName(held_pairs, allowMissingColumns=True)
    return _aggregate_by_pair(partitioning.deal(facts, _aggregate_by_pair)).filter(
        "on_sale IS NOT NULL"
    )


def _aggregate_by_pair(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*PAIR_KEYS, *get_partition_columns(facts)).agg(
        F.expr("bool_or(on_sale) AS on_sale"),
        F.expr("bool_or(introduced) AS introduced"),
        F.expr("bool_or(is_member) IS TRUE AS is_member"),
        F.expr("bool_or(is_held) IS TRUE AS is_held"),
        *(agg_expr.alias(name) for name, agg_expr in _price_and_receipt_aggs().items()),
    )


def _price_and_receipt_aggs() -> dict[str, Column]:
    return {
        "unit_retail": F.max("unit_retail"),
        "original_retail": F.max("original_retail"),
        "first_received": F.min("first_received"),
        "last_received": F.max("last_received"),
    }


def filter_new_geo_prods(pairs: DataFrame) -> DataFrame:
    """Keep the pairs that are on sale and introduced, and neither in a plan nor on hold."""
    return pairs.filter(_IS_NEW).select(*PAIR_KEYS)


def add_store_price_rollup(pairs: DataFrame) -> DataFrame:
    """Return new pairs with prices and receipt dates rolled up over all pairs by product and store.

    pair_cnt counts the new pairs per product and store, and leads_store flags exactly one of them.
    """
    store_window = Window.partitionBy(
        *PRODUCT_KEYS, *get_partition_columns(pairs), "store"
    ).orderBy(F.desc("is_new"))
    unbounded_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = {"pair_cnt": F.count_if("is_new"), **_price_and_receipt_aggs()}
    return (
        pairs.withColumn("is_new", F.expr(_IS_NEW))
        .select(
            *PAIR_KEYS,
            *get_partition_columns(pairs),
            "is_new",
            (F.row_number().over(store_window) == 1).alias("leads_store"),
            *(
                agg_expr.over(unbounded_window).alias(name)
                for name, agg_expr in agg_exprs.items()
            ),
        )
        .filter("is_new")
        .drop("is_new")
    )


def aggregate_stock_by_store(priced_pairs: DataFrame) -> DataFrame:
    """Return one row per product and store that has new pairs."""
    return priced_pairs.filter("leads_store").drop("leads_store", *GEO_PROD)


def get_product_discounts(
    snapshot: DataFrame, styles: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Return one row per stocked product in ``styles``, with its discounts and a plannable flag."""
    products = filter_plannable_pairs(snapshot.select(*PRODUCT_KEYS).distinct(), styles)
    return products.withColumn("plannable", F.lit(True)).join(
        discounts, list(PRODUCT_KEYS), "left"
    )


def final_discounts(
    products: DataFrame, classes: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return one row per product with the final discount bounds of its best-ranked overrides.

    Rules must match the product's chain, group and department exactly. Products with no matching
    rule get nulls.
    """
    dept_groups = broadcast_if_small(classes.select("dept", "group_no").distinct())
    exact_keys = ("chain_id", "group_no", "dept")
    wildcard_keys = ("class", "season_code", *PLAN_GROUP_KEYS)
    rules = overrides.selectExpr(
        *exact_keys,
        *wildcard_keys,
        "rank",
        "if(final_disc_value_type = 1, final_disc_value, NULL) AS percent_off",
        "if(final_disc_value_type = 1, NULL, final_disc_value) AS fixed_price",
    )
    products_with_group = products.join(dept_groups, "dept", "left")
    return (
        filter_best_ranked(
            match_rules(products_with_group, rules, wildcard_keys, exact_keys, "left"),
            PRODUCT_KEYS,
        )
        .groupBy(*PRODUCT_KEYS, *get_partition_columns(products))
        .agg(
            F.expr("min(percent_off) AS least_percent_off"),
            F.expr("max(percent_off) AS most_percent_off"),
            F.expr("max(fixed_price) AS fixed_price"),
        )
    )


def with_kill_price(
    stock: DataFrame,
    discounts: DataFrame,
    partitioning: ProductPartitioning = ProductPartitioning(),
) -> DataFrame:
    """Add kill_price, the highest final price from the product's rules, and the at_kill_price flag.

    Prices are compared as exact decimals, before kill_price is cast to double.
    """
    kill_price = F.expr("""greatest((1 - least_percent_off * 0.01) * original_retail,
                    (1 - most_percent_off * 0.01) * original_retail,
                    fixed_price)""")
    return (
        partitioning.join(stock, discounts, "left")
        .withColumn("kill_price", kill_price)
        .withColumn("at_kill_price", F.expr("(unit_retail <= kill_price) IS TRUE"))
        .withColumn("kill_price", F.col("kill_price").cast("double"))
        .drop("least_percent_off", "most_percent_off", "fixed_price")
    )


def kill_price_items(priced_stock: DataFrame) -> DataFrame:
    """Return the stock that needs no plan because it already sells at or below its kill price."""
    return priced_stock.filter("at_kill_price").select(
        *PRODUCT_STORE_KEYS, "unit_retail", "original_retail", "kill_price"
    )


def exclude_pairs_at_kill_price(priced_pairs: DataFrame) -> DataFrame:
    """Drop the pairs whose product has reached its kill price in that store."""
    return priced_pairs.filter("NOT at_kill_price").select(
        *PAIR_KEYS, *get_partition_columns(priced_pairs)
    )


def aggregate_receipt_dates(
    priced_stock: DataFrame,
    store_groups: DataFrame,
    new_stores: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Compute each eligible product's first and last receipt dates per cluster group.

    Dates from new stores are ignored because their opening stock would delay the markdown in every
    store. Groups where only new stores carry the product are dropped. pair_cnt is the member count
    a plan would have, including new stores, so plans can be sized without a fan-out to stores.
    planned indicates whether the product already has members in the group.
    """
    new_store_flags = broadcast_if_small(
        new_stores.selectExpr("store", "true AS opening")
    )
    partition_cols = [
        name for name in get_partition_columns(priced_stock) if name != SHARD
    ]
    stock = (
        priced_stock.filter("NOT at_kill_price")
        .join(store_groups, "store")
        .join(new_store_flags, "store", "left")
        .selectExpr(
            *PRODUCT_GROUP_KEYS,
            *partition_cols,
            "pair_cnt",
            "opening IS NULL AS established",
            "if(opening, NULL, first_received) AS first_received",
            "if(opening, NULL, last_received) AS last_received",
        )
    )
    planned_groups = (
        members.join(store_groups, "cluster_group_id", "left_semi")
        .groupBy(*PRODUCT_KEYS)
        .agg(F.collect_set("cluster_group_id").alias("planned_groups"))
    )
    return (
        stock.groupBy(*PRODUCT_GROUP_KEYS, *partition_cols)
        .agg(
            F.expr("min(first_received) AS first_received"),
            F.expr("max(last_received) AS last_received"),
            F.expr("sum(pair_cnt) AS pair_cnt"),
            F.expr("bool_or(established) AS established"),
        )
        .filter("established")
        .join(planned_groups, list(PRODUCT_KEYS), "left")
        .selectExpr(
            *PRODUCT_GROUP_KEYS,
            "first_received",
            "last_received",
            "array_contains(planned_groups, cluster_group_id) IS TRUE AS planned",
            "pair_cnt",
            *partition_cols,
        )
    )


def find_late_join_plans(
    eligible_pairs: DataFrame,
    receipts: DataFrame,
    members: DataFrame,
    headers: DataFrame,
    store_groups: DataFrame,
    partitioning: ProductPartitioning = ProductPartitioning(),
) -> DataFrame:
    """Match each eligible pair to open plans that contain its product in one of its store's groups.

    Only the maximum plan name per product and cluster group can be selected, so members are
    pre-aggregated to that name before the join to the pairs.
    """
    open_members = members.join(headers.filter(IS_OPEN), list(PLAN_KEYS), "left_semi")
    open_plans = open_members.groupBy(*PRODUCT_GROUP_KEYS).agg(
        F.max("mdo_plan_nm").alias("mdo_plan_nm")
    )
    open_plans = open_plans.join(
        receipts.filter("planned"), list(PRODUCT_KEYS), "left_semi"
    )
    return partitioning.join_in_groups(eligible_pairs, open_plans, store_groups)


def late_members(plan_matches: DataFrame) -> DataFrame:
    """Build one member per geo_id and prod_id from the match with the max plan name and group."""
    match_struct = F.struct("mdo_plan_nm", "cluster_group_id", *PRODUCT_STORE_KEYS)
    best_matches = plan_matches.groupBy(*GEO_PROD).agg(
        F.max(match_struct).alias("offer")
    )
    return build_new_members(best_matches.select(*GEO_PROD, "offer.*"))


def build_new_members(plan_pairs: DataFrame) -> DataFrame:
    """Build the member rows that tell the price optimizer to add the given pairs."""
    return plan_pairs.selectExpr(
        "mdo_plan_nm",
        *PAIR_KEYS,
        f"{ADD} AS action_cd",
        f"'{WAITING}' AS status",
        "cluster_group_id",
    )

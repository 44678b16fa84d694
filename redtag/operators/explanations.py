"""Diagnostic and what-if reports for a planning week."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.config import SplitLimits
from redtag.functions.text import truncate_name
from redtag.keys import PLAN_KEYS, PRODUCT_KEYS, PRODUCT_GROUP_KEYS, SLICE_KEYS
from redtag.operators.assembly import build_split_plan_name
from redtag.operators.classification import SEASON_UDA, is_preferred_variant
from redtag.operators.joins import count_found


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_classification_funnel(
    skus: DataFrame,
    attributes: DataFrame,
    described_skus: DataFrame,
    classified_skus: DataFrame,
) -> DataFrame:
    """Count SKUs by department and outcome of the type and season classification."""
    stage_flags = (
        attributes.selectExpr("item", f"season_uda > {SEASON_UDA} AS several_seasons"),
        described_skus.select("item", "unknown_group"),
        classified_skus.selectExpr("item", "exclude_uda IS NOT NULL AS excluded"),
    )
    df = _union_by_name(
        skus.selectExpr("item", "dept", "colour IS NULL AS no_colour"), *stage_flags
    )
    outcome = F.expr("""CASE WHEN excluded THEN 'excluded'
                WHEN NOT excluded THEN 'classified'
                WHEN several_seasons IS NULL THEN 'no_season'
                WHEN several_seasons AND unknown_group IS NULL THEN 'several_seasons'
                WHEN no_colour THEN 'no_colour'
                WHEN unknown_group THEN 'unknown_group'
                ELSE 'other_variant'
           END""")
    return (
        df.groupBy("item")
        .agg(*(F.max(name).alias(name) for name in df.columns if name != "item"))
        .filter("no_colour IS NOT NULL")
        .groupBy("dept", outcome.alias("outcome"))
        .agg(F.count("*").alias("sku_cnt"))
    )


def build_eligibility_funnel(
    all_pairs: DataFrame,
    styles: DataFrame,
    plannable_styles: DataFrame,
    regular_stores: DataFrame,
    priced_stock: DataFrame,
    late_members: DataFrame,
) -> DataFrame:
    """Count all product-store pairs in the snapshot by department and eligibility outcome.

    Pairs are pre-aggregated by style before any large join. Pairs at their kill price and late
    joiners are first counted as open, then reclassified with offsetting counts.
    """
    outcome = """CASE WHEN NOT on_sale THEN 'status'
                      WHEN NOT introduced OR colour IS NULL THEN 'not_introduced'
                      WHEN store_ok IS NULL THEN 'store'
                      WHEN is_member THEN 'member'
                      WHEN is_held THEN 'held'
                      ELSE 'open'
                 END AS outcome"""
    flagged = all_pairs.join(
        regular_stores.withColumn("store_ok", F.lit(True)), "store", "left"
    )

    def reclassify_open(df: DataFrame, target: str, count_sql: str) -> DataFrame:
        deltas = f"stack(2, 'open', -{count_sql}, '{target}', {count_sql}) AS (outcome, pairs)"
        return df.selectExpr("style", deltas)

    counts = _union_by_name(
        flagged.selectExpr("style", outcome, "1L AS pairs"),
        reclassify_open(priced_stock.filter("at_kill_price"), "kill_price", "pair_cnt"),
        reclassify_open(late_members, "late_join", "1L"),
    )
    fails_style_check = (
        "style_ok IS NULL AND outcome NOT IN ('status', 'not_introduced')"
    )
    return (
        counts.groupBy("style", "outcome")
        .agg(F.sum("pairs").alias("pairs"))
        .join(styles.select("style", "dept"), "style", "left")
        .join(plannable_styles.withColumn("style_ok", F.lit(True)), "style", "left")
        .groupBy(
            "dept", F.expr(f"if({fails_style_check}, 'style', outcome) AS outcome")
        )
        .agg(F.sum("pairs").alias("geo_prod_cnt"))
        .filter("geo_prod_cnt > 0")
    )


def get_candidate_outcomes(
    candidates: DataFrame, step_outputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the first step that filtered out each product and cluster group, or 'planned'.

    ``step_outputs`` maps each step, in order, to its output rows. Each output is a subset of the
    previous one, so the last step containing a key determines its outcome and no join is needed.
    """
    passed_keys = (
        df.selectExpr(*PRODUCT_GROUP_KEYS, f"{index} AS steps_passed")
        for index, df in enumerate(step_outputs.values(), start=1)
    )
    progress = _union_by_name(
        candidates.selectExpr(*PRODUCT_GROUP_KEYS, *SLICE_KEYS, "0 AS steps_passed"),
        *passed_keys,
    )
    return progress.groupBy(*PRODUCT_GROUP_KEYS).agg(
        *(F.max(name).alias(name) for name in SLICE_KEYS),
        F.get(F.lit([*step_outputs, "planned"]), F.max("steps_passed")).alias(
            "outcome"
        ),
    )


def upcoming_markdowns(
    dated_products: DataFrame, priced_stock: DataFrame, store_groups: DataFrame
) -> DataFrame:
    """Count the products and pairs due in each future Monday run, by department and type."""
    not_yet_due = (
        dated_products.groupBy(*PRODUCT_GROUP_KEYS, "dept", "merch_type")
        .agg(
            F.bool_or("due").alias("due"),
            F.expr("next_day(date_sub(min(start_date), 1), 'Monday') AS run_date"),
        )
        .filter("NOT due AND run_date IS NOT NULL")
    )
    stock = priced_stock.filter("NOT at_kill_price").join(store_groups, "store")
    report_keys = ("run_date", "dept", "merch_type")
    return (
        stock.join(not_yet_due, list(PRODUCT_GROUP_KEYS))
        .groupBy(*report_keys, *PRODUCT_KEYS)
        .agg(F.count_distinct("store").alias("store_cnt"))
        .groupBy(*report_keys)
        .agg(
            F.count("*").alias("product_cnt"), F.sum("store_cnt").alias("geo_prod_cnt")
        )
    )


def find_season_conflicts(typed_skus: DataFrame) -> DataFrame:
    """Return products with multiple types or seasons, and the variants with fewest and most SKUs."""
    preferences = ("fewest", "most")
    variant_aggs = (
        F.max(F.when(F.col(prefer), F.col(column))).alias(f"{prefer}_{label}")
        for prefer in preferences
        for column, label in (("merch_type", "type"), ("season_code", "season"))
    )
    return (
        typed_skus.filter("colour IS NOT NULL")
        .groupBy(*PRODUCT_KEYS, *SLICE_KEYS)
        .count()
        .withColumns(
            {prefer: is_preferred_variant(prefer, "count") for prefer in preferences}
        )
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.count("*").alias("variant_cnt"),
            F.sum("count").alias("sku_cnt"),
            *variant_aggs,
        )
        .filter("variant_cnt > 1")
    )


def sweep_stock_thresholds(
    candidates: DataFrame, style_stock: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count candidate products that warehouse stock would block, by threshold and department."""
    styles = (
        candidates.filter("merch_type IN ('FAB', 'SEA')")
        .groupBy("style", "dept")
        .agg(F.count_distinct("colour").alias("products"))
    )
    wh_blocked = "coalesce(wh_stock, 0) > threshold"
    pack_blocked = "max_pack_stock > threshold"
    return (
        styles.join(style_stock, "style", "left")
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("threshold", "dept")
        .agg(
            F.expr("sum(products) AS product_cnt"),
            F.expr(f"sum(if({wh_blocked}, products, 0)) AS wh_blocked_cnt"),
            F.expr(f"sum(if({pack_blocked}, products, 0)) AS pack_blocked_cnt"),
            F.expr(
                f"sum(if({wh_blocked} OR {pack_blocked}, products, 0)) AS blocked_cnt"
            ),
        )
    )


def find_plan_name_collisions(
    policies: DataFrame, stored_headers: DataFrame
) -> DataFrame:
    """Return new plan names that collide with each other or a stored plan after truncation.

    The price optimizer identifies plans by name only, so it would treat them as one plan.
    """
    names = policies.groupBy(truncate_name("mdo_plan_nm").alias("mdo_plan_nm")).agg(
        F.count_distinct("mdo_plan_nm").alias("new_plan_cnt")
    )
    name_counts = count_found(names, stored_headers, PLAN_KEYS, "stored_header_cnt")
    return name_counts.filter("new_plan_cnt > 1 OR stored_header_cnt > 0")


def sweep_split_limits(
    numbered_products: DataFrame, limit_sets: Sequence[SplitLimits]
) -> DataFrame:
    """Return the plans each set of limits would produce, with their sizes and an oversize flag.

    A null plan name represents the members that would be dropped.
    """
    scenarios = (
        F.struct(
            F.lit(limits.bucket_size).alias("bucket_size"),
            F.lit(limits.product_limit).alias("product_limit"),
            F.lit(limits.member_limit).alias("member_limit"),
            build_split_plan_name(limits).alias("mdo_plan_nm"),
        )
        for limits in limit_sets
    )
    return (
        numbered_products.select("base_name", "pair_cnt", F.inline(F.array(*scenarios)))
        .groupBy(
            "bucket_size", "product_limit", "member_limit", "base_name", "mdo_plan_nm"
        )
        .agg(F.count("*").alias("product_cnt"), F.sum("pair_cnt").alias("member_cnt"))
        .withColumn(
            "oversize",
            F.expr("product_cnt >= product_limit OR member_cnt >= member_limit"),
        )
        .drop("product_limit", "member_limit")
    )

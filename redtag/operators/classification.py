"""Derive each SKU's merchandise type, season and plan group from its attribute rows.

There are three merchandise types. FAB is scheduled from its last receipt. SEA starts after its
receipts and ends on its season's outdate. PSEA is scheduled backwards from the outdate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.keys import PLAN_GROUP_KEYS, PRODUCT_KEYS, SLICE_KEYS
from redtag.operators.joins import broadcast_if_small, join_small, lookup
from redtag.operators.rules import SEASONLESS

# Attribute IDs for season and plan group.
SEASON_UDA, GROUP_UDA = 10, 25


def get_season_attributes(udas: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the season attributes whose code has a description, one row per description."""
    season_codes = codes.filter(f"code_type = '{SEASON_UDA}' AND code_desc IS NOT NULL")
    return (
        udas.filter(f"uda_type = 'LOV' AND uda_id = {SEASON_UDA}")
        .withColumn("code", F.col("uda_value").cast("string"))
        .join(
            broadcast_if_small(season_codes.select("code", "code_desc").distinct()),
            "code",
        )
        .selectExpr(
            "item", "uda_id AS season_uda", "uda_value AS season_value", "code_desc"
        )
    )


def get_plan_group_attributes(udas: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the plan group attributes, or no rows if the code table doesn't enable plan groups."""
    feature_flag = codes.filter(f"code_type = '{GROUP_UDA}' AND code_desc = 'MDO_GRP'")
    return (
        udas.filter(f"uda_type = 'LOV' AND uda_id = {GROUP_UDA}")
        .filter(feature_flag.exists())
        .selectExpr("item", "uda_id AS mdo_uda", "uda_value AS mdo_value")
    )


def exclusion_marks(udas: DataFrame, exclusion_rules: DataFrame) -> DataFrame:
    """Return an 'X' flag for each attribute row that excludes its item from planning.

    A rule with no value for the row's type matches any value. Empty strings are treated as null.
    """
    rules = exclusion_rules.filter(
        "process_id = 'MDPL' AND exclude_ind = 'Y'"
    ).selectExpr(
        "uda_id AS rule_uda_id",
        "uda_lov_value",
        "nullif(uda_ff_value, '') AS uda_ff_value",
        "uda_date_value",
    )
    matches_rule = F.expr("""uda_id = rule_uda_id AND CASE uda_type
               WHEN 'LOV' THEN uda_value = coalesce(uda_lov_value, uda_value)
               WHEN 'FF' THEN uda_text <> '' AND uda_text = coalesce(uda_ff_value, uda_text)
               WHEN 'DATE' THEN uda_date = coalesce(uda_date_value, uda_date)
           END""")
    matched_udas = udas.join(broadcast_if_small(rules), matches_rule, "left_semi")
    return matched_udas.selectExpr("item", "'X' AS exclude_uda")


def pivot_item_attributes(
    seasons: DataFrame, plan_groups: DataFrame, exclusion_flags: DataFrame
) -> DataFrame:
    """Pivot to one row per item that has a season, with its plan group and exclusion flag.

    Distinct attribute rows are summed, so an item with two seasons gets attribute ID 20. That ID
    matches no lookup, which excludes ambiguous items from planning. Flags are counted because
    aggregating them as strings would make Spark sort all rows twice.
    """
    attributes = (
        seasons.unionByName(plan_groups, allowMissingColumns=True)
        .unionByName(exclusion_flags, allowMissingColumns=True)
        .distinct()
    )
    sum_cols = ("season_uda", "season_value", *PLAN_GROUP_KEYS)
    return (
        attributes.groupBy("item")
        .agg(
            *(F.expr(f"try_cast(sum({name}) AS int) AS {name}") for name in sum_cols),
            F.expr("if(count(exclude_uda) > 0, 'X', NULL) AS exclude_uda"),
        )
        .filter("season_uda IS NOT NULL")
    )


def with_season_code(
    attributes: DataFrame, skus: DataFrame, codes: DataFrame
) -> DataFrame:
    """Join attributes to known SKUs and add season_code, with one row per matching season name."""
    season_names = codes.filter("code_desc IS NOT NULL").selectExpr(
        "code_type", "code", "code_desc AS season_code"
    )
    join_condition = F.expr(
        "code_type = string(season_uda) AND code = string(season_value)"
    )
    enriched_skus = attributes.join(skus, "item").join(
        broadcast_if_small(season_names.distinct()), join_condition
    )
    return enriched_skus.drop("code_type", "code")


def flag_hierarchy_exceptions(
    skus: DataFrame, exceptions: DataFrame, classes: DataFrame
) -> DataFrame:
    """Add is_exception: true if an exception in the SKU's merchandise group covers its subclass."""
    exceptions_by_dept = (
        exceptions.withColumnRenamed("dept", "only_dept")
        .transform(join_small, classes.select("dept", "group_no"), ["group_no"])
        .filter("dept = coalesce(only_dept, dept)")
        .groupBy("dept")
        .agg(F.expr("collect_set(struct(class, subclass)) AS _covered"))
    )
    is_exception = F.expr(
        """exists(_covered, entry -> class = coalesce(entry.class, class)
                              AND subclass = coalesce(entry.subclass, subclass)) IS TRUE"""
    )
    return (
        skus.join(broadcast_if_small(exceptions_by_dept), "dept", "left")
        .withColumn("is_exception", is_exception)
        .drop("_covered")
    )


def flag_group_rules(skus: DataFrame, timing_rules: DataFrame) -> DataFrame:
    """Add has_group_rule: true if an active timing rule matches the SKU's plan group exactly."""
    groups_with_rules = timing_rules.selectExpr(
        *PLAN_GROUP_KEYS, "true AS has_group_rule"
    ).distinct()
    flagged_skus = skus.join(
        broadcast_if_small(groups_with_rules), list(PLAN_GROUP_KEYS), "left"
    )
    return flagged_skus.withColumn(
        "has_group_rule", F.col("has_group_rule").isNotNull()
    )


def assign_merch_types(flagged_skus: DataFrame, special_chain_id: int) -> DataFrame:
    """Assign each SKU's merchandise type. Requires the is_exception and has_group_rule flags."""
    return flagged_skus.selectExpr(
        "item",
        *PRODUCT_KEYS,
        "season_code",
        f"""CASE WHEN season_code = '{SEASONLESS}' THEN 'FAB'
                 WHEN mdo_uda IS NULL AND is_exception THEN 'PSEA'
                 WHEN mdo_uda = {GROUP_UDA} THEN if(has_group_rule, 'PSEA', 'FAB')
                 WHEN chain_id = {special_chain_id} THEN 'FAB'
                 ELSE 'SEA'
            END AS merch_type""",
        *PLAN_GROUP_KEYS,
        "exclude_uda",
    )


def add_plan_group_description(
    classified_skus: DataFrame, uda_lookups: DataFrame
) -> DataFrame:
    """Add the plan group description, dropping SKUs without a colour.

    SKUs in an unknown plan group can't be planned, but still count towards their product's type and
    season. Their plan group keys are set to null and they are flagged as unknown_group.
    """
    descriptions = uda_lookups.groupBy(
        F.col("uda_id").alias("mdo_uda"), F.col("uda_value").alias("mdo_value")
    ).agg(F.max("uda_value_desc").alias("mdo_value_desc"), F.lit(True).alias("known"))
    return (
        classified_skus.filter("colour IS NOT NULL")
        .join(broadcast_if_small(descriptions), list(PLAN_GROUP_KEYS), "left")
        .selectExpr(
            "item",
            *PRODUCT_KEYS,
            *SLICE_KEYS,
            *(f"if(known, {name}, NULL) AS {name}" for name in PLAN_GROUP_KEYS),
            "mdo_value_desc",
            "exclude_uda",
            "mdo_uda IS NOT NULL AND known IS NULL AS unknown_group",
        )
    )


def aggregate_product_classes(skus: DataFrame) -> DataFrame:
    """Aggregate SKUs to one row per product and classification, with the SKU count as sku_cnt.

    A row is allowed in plans if at least one of its SKUs has no exclusion flag.
    """
    group_keys = (name for name in skus.columns if name not in ("item", "exclude_uda"))
    return skus.groupBy(*group_keys).agg(
        F.expr("count(*) AS sku_cnt"), F.expr("bool_or(exclude_uda IS NULL) AS allowed")
    )


def is_preferred_variant(prefer: str, sku_count_col: str) -> Column:
    """Flag rows whose type and season have the ``"fewest"`` or ``"most"`` SKUs in their product."""
    count_order = {"fewest": F.asc, "most": F.desc}[prefer](sku_count_col)
    product_window = Window.partitionBy(*PRODUCT_KEYS).orderBy(
        count_order, "season_code", F.desc("merch_type")
    )
    return F.rank().over(product_window) == 1


def select_representative_class(classified_skus: DataFrame, prefer: str) -> DataFrame:
    """Select one type and season per product, returning one row per product and known plan group.

    SKUs are pre-aggregated, so the windows process only a few classification rows per product.
    """
    variant_window = Window.partitionBy(*PRODUCT_KEYS, *SLICE_KEYS)
    return (
        aggregate_product_classes(classified_skus)
        .repartition(*PRODUCT_KEYS)
        .withColumn("variant_cnt", F.sum("sku_cnt").over(variant_window))
        .withColumn("chosen", is_preferred_variant(prefer, "variant_cnt"))
        .filter("chosen AND NOT unknown_group")
        .drop("variant_cnt", "chosen", "unknown_group")
    )


def filter_representative_skus(
    classified_skus: DataFrame, selected_classes: DataFrame
) -> DataFrame:
    """Keep the plannable SKUs that match their product's selected type and season."""
    plannable_skus = classified_skus.filter("NOT unknown_group").drop("unknown_group")
    return lookup(
        plannable_skus,
        selected_classes.select(*PRODUCT_KEYS, *SLICE_KEYS),
        (*PRODUCT_KEYS, *SLICE_KEYS),
        "left_semi",
    )


def with_style_hierarchy(products: DataFrame, styles: DataFrame) -> DataFrame:
    """Add the chain, department and class of each product's style. Unknown styles are dropped."""
    return lookup(
        products,
        styles.select("style", "chain_id", "dept", "class"),
        ["style"],
        "inner",
    )

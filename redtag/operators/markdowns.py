"""Markdowns applied outside the planner through regular price changes."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import IS_MARKDOWN, NOT_WITHDRAWN
from redtag.keys import PLAN_KEYS, PRODUCT_KEYS, PRODUCT_GROUP_KEYS, PRODUCT_STORE_KEYS
from redtag.operators.joins import many_to_many_join, semi_join, lookup
from redtag.session import run_in_parallel
from redtag.sources.scratch import materialize

RECENT_WINDOW = timedelta(days=7)


def _products_by_id(skus: DataFrame) -> DataFrame:
    """Map each SKU or style ID to its products. A style ID maps to all of its colours."""
    by_style = skus.selectExpr("style AS sku", *PRODUCT_KEYS).distinct()
    return skus.selectExpr("item AS sku", *PRODUCT_KEYS).unionByName(by_style)


def with_products(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Replace sku with product keys. Assumes lines per ID are bounded by groups and days."""
    return lookup(lines, _products_by_id(skus), ["sku"], "inner").drop("sku")


def recent_markdown_lines(
    price_changes: DataFrame, store_groups: DataFrame, run_date: date
) -> DataFrame:
    """Return markdowns from the week up to the run date, one row per line and cluster group."""
    return (
        price_changes.filter(IS_MARKDOWN)
        .filter(F.col("active_date").between(run_date - RECENT_WINDOW, run_date))
        .join(store_groups, "store")
        .select("sku", "cluster_group_id", "price_change")
    )


def get_recent_markdowns(recent_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Return one row per product, cluster group and price change in the recent lines."""
    products = many_to_many_join(
        recent_lines.distinct(), _products_by_id(skus), ["sku"]
    )
    return products.select(*PRODUCT_GROUP_KEYS, "price_change").distinct()


def get_marked_down_products(recent_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the products and cluster groups in the recent lines, once per SKU or style ID."""
    return with_products(recent_lines.drop("price_change").distinct(), skus)


def flag_recent_markdown(candidates: DataFrame, markdowns: DataFrame) -> DataFrame:
    """Add pcms_mkdn: 'Y' if the product was recently marked down in the cluster group, else 'N'."""
    groups = markdowns.groupBy(*PRODUCT_KEYS).agg(
        F.collect_set("cluster_group_id").alias("_marked")
    )
    flag = F.expr("if(array_contains(_marked, cluster_group_id), 'Y', 'N')")
    joined = candidates.join(groups, list(PRODUCT_KEYS), "left")
    return joined.withColumn("pcms_mkdn", flag).drop("_marked")


def _count_price_changes(
    price_changes: DataFrame, skus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return style-level and product-level markdown counts per store and set of active dates.

    Counting the levels separately avoids duplicating a style's changes for each colour. A change
    that lists both a style and its SKU must count once, so a -1 at product level offsets the
    style-level count.
    """
    lines = price_changes.filter(IS_MARKDOWN).select(
        "sku", "store", "price_change", "active_date"
    )
    lines = lines.distinct()
    days = F.sort_array(F.collect_set("active_date"))
    change_keys = ("style", "store", "price_change")
    by_style = (
        lines.withColumnRenamed("sku", "style")
        .groupBy(*change_keys)
        .agg(days.alias("days"))
    )
    by_product = (
        lookup(lines, skus.selectExpr("item AS sku", *PRODUCT_KEYS), ["sku"], "inner")
        .groupBy(*change_keys, "colour")
        .agg(days.alias("sku_days"))
        .transform(lookup, by_style, change_keys)
        .selectExpr(
            *PRODUCT_STORE_KEYS,
            """stack(2, coalesce(sort_array(array_union(sku_days, days)), sku_days), 1, days, -1)
               AS (days, changes)""",
        )
        .filter("days IS NOT NULL")
    )
    return (
        by_style.groupBy("style", "store", "days").agg(
            F.count("*").alias("change_cnt")
        ),
        by_product.groupBy(*PRODUCT_STORE_KEYS, "days").agg(
            F.sum("changes").alias("change_cnt")
        ),
    )


def count_markdowns_during_plans(
    price_changes: DataFrame, skus: DataFrame, members: DataFrame, headers: DataFrame
) -> DataFrame:
    """Count external markdowns within each plan's date ranges, per plan, product and store.

    Price changes with the same active dates are pre-aggregated before the join to members, which
    avoids a row explosion for products with many changes and many plans. The arrays hold
    distinct dates, so their size is bounded by the calendar.
    """
    date_ranges = (
        headers.groupBy(*PLAN_KEYS, "start_dt")
        .agg(F.max("end_dt").alias("end_dt"))
        .groupBy(*PLAN_KEYS)
        .agg(F.expr("collect_list(struct(start_dt, end_dt)) AS spans"))
    )
    planned = (
        members.filter(NOT_WITHDRAWN).select(*PLAN_KEYS, *PRODUCT_STORE_KEYS).distinct()
    )
    inputs = (
        semi_join(planned, skus, PRODUCT_KEYS),
        *_count_price_changes(price_changes, skus),
    )
    planned, style_counts, product_counts = run_in_parallel(
        members.sparkSession,
        *(partial(materialize, df, "markdown_sides") for df in inputs),
    )
    plan_changes = many_to_many_join(
        planned, style_counts, ("style", "store")
    ).unionByName(many_to_many_join(planned, product_counts, PRODUCT_STORE_KEYS))
    days_in_plan = (
        "filter(days, day -> exists(spans, s -> day >= s.start_dt AND day <= s.end_dt))"
    )
    return (
        lookup(plan_changes, date_ranges, PLAN_KEYS, "inner")
        .withColumn("hits", F.expr(days_in_plan))
        .filter("size(hits) > 0")
        .groupBy(*PLAN_KEYS, *PRODUCT_STORE_KEYS)
        .agg(
            F.expr("sum(change_cnt) AS change_cnt"),
            F.expr("min(array_min(hits)) AS first_active_date"),
            F.expr("max(array_max(hits)) AS last_active_date"),
        )
    )

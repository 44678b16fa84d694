"""Store inventory reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redtag.config import SplitLimits
from redtag.functions.conditions import ON_SALE, all_present
from redtag.keys import HIERARCHY_KEYS, PRODUCT_KEYS, PRODUCT_STORE_KEYS
from redtag.operators.calendar import add_fiscal_week_label
from redtag.operators.joins import broadcast_if_small, lookup

AGE_PERCENTILES = (10, 50, 90, 99)

# A sketch of 2**12 hashes is exact up to that count, and has a standard error of 1.6% beyond it.
_SKETCH_BITS = 12


def count_receipts_by_fiscal_week(
    snapshot: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count rows per store and fiscal week of last receipt."""
    return (
        add_fiscal_week_label(snapshot, "last_received", calendar)
        .groupBy("store", "bow_date", "week_no", "fiscal_label")
        .agg(F.count("*").alias("row_cnt"))
    )


def build_plan_coverage_rollup(
    snapshot: DataFrame,
    running_members: DataFrame,
    styles: DataFrame,
    classes: DataFrame,
) -> DataFrame:
    """Roll up on-sale, clearance and planned counts, and markdown depth, by hierarchy level."""
    stock = snapshot.filter(
        f"{ON_SALE} AND {all_present(PRODUCT_STORE_KEYS)}"
    ).selectExpr(
        *PRODUCT_STORE_KEYS,
        "status = 'CLEARANCE' AS clearance",
        "unit_retail",
        "original_retail",
    )
    planned = running_members.selectExpr(*PRODUCT_STORE_KEYS, "true AS planned")
    agg_columns = ("clearance", "planned", "unit_retail", "original_retail")
    has_prices = "unit_retail IS NOT NULL AND original_retail > 0"
    per_style = (
        stock.unionByName(planned, allowMissingColumns=True)
        .groupBy(*PRODUCT_STORE_KEYS)
        .agg(*(F.max(name).alias(name) for name in agg_columns))
        .filter("clearance IS NOT NULL")
        .groupBy("style")
        .agg(
            F.expr("count(*) AS geo_prod_cnt"),
            F.expr("count_if(clearance) AS clearance_cnt"),
            F.expr("count(planned) AS planned_cnt"),
            F.expr(f"sum(if({has_prices}, unit_retail, NULL)) AS retail"),
            F.expr(f"sum(if({has_prices}, original_retail, NULL)) AS original"),
        )
    )
    style_hierarchy = styles.select("style", "dept", "class").join(
        broadcast_if_small(classes.select(*HIERARCHY_KEYS)), ["dept", "class"]
    )
    count_columns = ("geo_prod_cnt", "clearance_cnt", "planned_cnt")
    return (
        per_style.join(style_hierarchy, "style", "left")
        .rollup(*HIERARCHY_KEYS)
        .agg(
            (len(HIERARCHY_KEYS) - F.bit_count(F.grouping_id())).alias("hier_level"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.expr("1 - double(sum(retail)) / double(sum(original)) AS markdown_depth"),
        )
        .select("hier_level", *HIERARCHY_KEYS, *count_columns, "markdown_depth")
    )


def approx_plan_sizes(
    snapshots: DataFrame,
    styles: DataFrame,
    store_groups: DataFrame,
    limits: SplitLimits,
) -> DataFrame:
    """Estimate distinct products and product-store pairs on sale per week, class and cluster group.

    Theta sketches are merged map-side, so raw rows aren't shuffled. They retain the smallest
    hashes, so results don't depend on row order, duplicates or partitioning. Each product belongs
    to a single style, so counts are estimated per style before the join to the item master.
    """

    def build_estimate_sql(columns: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({columns}), {_SKETCH_BITS}))"

    per_style = (
        snapshots.filter(f"{ON_SALE} AND {all_present(PRODUCT_KEYS)}")
        .join(store_groups, "store")
        .groupBy("style", "snapshot_dt", "cluster_group_id")
        .agg(
            F.expr("count(*) AS row_cnt"),
            F.expr(f"{build_estimate_sql('style, colour')} AS product_est"),
            F.expr(f"{build_estimate_sql('style, colour, store')} AS geo_prod_est"),
        )
    )
    may_split = f"product_est >= {limits.product_limit} OR geo_prod_est >= {limits.member_limit}"
    return (
        per_style.join(styles.select("style", "dept", "class"), "style")
        .groupBy("snapshot_dt", "dept", "class", "cluster_group_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_cnt", "product_est", "geo_prod_est")
            )
        )
        .withColumn("may_split", F.expr(may_split))
    )


def compute_stock_age_percentiles(
    snapshot: DataFrame, styles: DataFrame, as_of: date
) -> DataFrame:
    """Compute the min, max and percentiles of days since last receipt, per department and status.

    Ages are whole days, so a histogram is as compact as a quantile sketch and is exact. The window
    functions run over that histogram.
    """
    ages = (
        snapshot.filter(f"{ON_SALE} AND last_received IS NOT NULL")
        .groupBy(
            "style", "status", F.datediff(F.lit(as_of), "last_received").alias("age")
        )
        .count()
    )
    histogram = (
        lookup(ages, styles.select("style", "dept"), ["style"])
        .groupBy("dept", "status", "age")
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy("dept", "status")
    percentiles = (
        F.expr(
            f"min(if(100 * up_to_age >= {percent} * row_cnt, age, NULL)) AS age_p{percent}"
        )
        for percent in AGE_PERCENTILES
    )
    return (
        histogram.withColumns(
            {
                "up_to_age": F.sum("count").over(window.orderBy("age")),
                "row_cnt": F.sum("count").over(window),
            }
        )
        .groupBy("dept", "status", "row_cnt")
        .agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"), *percentiles)
    )

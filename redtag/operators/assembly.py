"""Assemble dated products into named, size-limited plans with pricing policies and members.

Names, sizes and policies are all resolved at product level. The fan-out to stores multiplies the
row count, so it runs once, as the last step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.config import SplitLimits
from redtag.functions.conditions import ADD, WAITING
from redtag.functions.text import truncate_name, concat_null_as_empty
from redtag.keys import (
    CANDIDATE_KEYS,
    HIERARCHY_KEYS,
    OVERRIDE_KEYS,
    PLAN_KEYS,
    PLAN_GROUP_KEYS,
    PRODUCT_GROUP_KEYS,
    SLICE_KEYS,
)
from redtag.operators.calendar import with_periods
from redtag.operators.layout import ProductPartitioning
from redtag.operators.numbering import number_rows
from redtag.operators.rules import filter_best_ranked, match_rules
from redtag.sources.schemas import HEADER_COLUMNS, POLICY_COLUMNS

# Source value that the price optimizer expects on plans created by this pipeline.
SOURCE = "RMS"

_GROUP_LABEL_LENGTH = 55
_HAS_OWN_PERIODS = "force_markdn_week IS NOT NULL OR pcms_mkdn = 'Y'"
_PLAN_ATTRIBUTES = (
    *SLICE_KEYS,
    *HIERARCHY_KEYS,
    "mdo_plan_desc",
    "pcms_mkdn",
    "start_dt",
    "end_dt",
)


def plan_names(
    dated_products: DataFrame,
    group_names: DataFrame,
    run_week_label: Column,
    run_date: date,
) -> DataFrame:
    """Add the base_name and start_dt of each product's plan, dropping plans that have ended.

    Products share a plan if and only if they match on every component of the name.
    """
    has_plan_group = F.col("mdo_value").isNotNull()
    name_prefix = concat_null_as_empty(
        "-",
        "season_code",
        "dept",
        F.when(has_plan_group, "MLT").otherwise(F.col("class").cast("string")),
        F.lit("CL"),
        "cluster_group_name",
        "merch_type",
        run_week_label,
        "date_yy_mm",
    )
    group_label = F.substring(
        concat_null_as_empty("-", "mdo_value", "mdo_value_desc"), 1, _GROUP_LABEL_LENGTH
    )
    base_name = F.concat_ws(
        "-",
        name_prefix,
        F.when(has_plan_group, group_label),
        F.when(F.col("pcms_mkdn") == "Y", "P"),
    )
    return (
        dated_products.filter(F.col("end_dt") > run_date)
        .join(group_names, "cluster_group_id", "left")
        .withColumns({"base_name": base_name, "start_dt": F.lit(run_date)})
        .selectExpr("base_name", *CANDIDATE_KEYS, *_PLAN_ATTRIBUTES, "pair_cnt")
        .distinct()
    )


def number_plan_products(named_products: DataFrame) -> DataFrame:
    """Add each product's row_no within its plan, along with the plan's totals.

    style_cnt is the plan's product count, and store_cnt is the resulting member count.
    """
    size_exprs = {"style_cnt": F.lit(1), "store_cnt": F.col("pair_cnt")}
    return number_rows(
        named_products, ["base_name"], (*CANDIDATE_KEYS, "end_dt"), size_exprs
    )


def bucket(limits: SplitLimits) -> Column:
    """Return a product's 1-based bucket number, derived from its row_no."""
    return F.expr(f"(row_no - 1) div {limits.bucket_size} + 1")


def build_split_plan_name(limits: SplitLimits) -> Column:
    """Build the final plan name for a numbered product.

    A plan within the limits keeps its name, and a larger one gets a two-character suffix per
    bucket. A plan that has too many members but fits in one bucket can't be split and gets null.
    """
    within_limits = F.expr(
        f"style_cnt < {limits.product_limit} AND store_cnt < {limits.member_limit}"
    )
    suffix = F.lpad(bucket(limits).cast("string"), 2, " ")
    return F.when(within_limits, F.col("base_name")).when(
        F.col("style_cnt") > limits.bucket_size,
        F.concat("base_name", F.lit("_"), suffix),
    )


def split_oversize_plans(
    numbered_products: DataFrame, limits: SplitLimits
) -> DataFrame:
    """Add style_bucket and the final, untruncated mdo_plan_nm to each numbered product."""
    return numbered_products.withColumns(
        {"style_bucket": bucket(limits), "mdo_plan_nm": build_split_plan_name(limits)}
    )


def expand_to_stores(
    plan_products: DataFrame,
    eligible_pairs: DataFrame,
    store_groups: DataFrame,
    partitioning: ProductPartitioning,
) -> DataFrame:
    """Expand each planned product to one row per eligible pair in its cluster group's stores."""
    return partitioning.join_in_groups(eligible_pairs, plan_products, store_groups)


def plan_facts(plan_products: DataFrame) -> DataFrame:
    """Return the distinct plan-level attributes, almost always one row per plan name."""
    named_products = plan_products.filter("mdo_plan_nm IS NOT NULL")
    return named_products.selectExpr(
        *PLAN_KEYS, *PLAN_GROUP_KEYS, *_PLAN_ATTRIBUTES
    ).distinct()


def select_best_overrides(plans: DataFrame, overrides: DataFrame) -> DataFrame:
    """Select each plan's pricing policy from its best-ranked override. Ties yield multiple rows."""
    ranked_overrides = overrides.filter("rank IS NOT NULL").selectExpr(
        *OVERRIDE_KEYS, "rank", *POLICY_COLUMNS
    )
    return (
        filter_best_ranked(
            match_rules(plans, ranked_overrides, OVERRIDE_KEYS), PLAN_KEYS
        )
        .selectExpr(
            *PLAN_KEYS,
            "rank",
            "if(merch_type = 'FAB', 0, 1) AS sell_through_type",
            *POLICY_COLUMNS,
        )
        .distinct()
    )


def build_plan_periods(
    plans: DataFrame,
    policies: DataFrame,
    calendar: DataFrame,
    delay_weeks: int,
    fixed: DataFrame | None = None,
) -> DataFrame:
    """Build the period string for each plan with a forced week or a recent markdown."""
    plans_with_policy = plans.join(
        policies.select(*PLAN_KEYS, "force_markdn_week"), list(PLAN_KEYS)
    )
    return (
        with_periods(
            plans_with_policy.filter(_HAS_OWN_PERIODS), calendar, delay_weeks, fixed
        )
        .selectExpr(
            *PLAN_KEYS,
            "pcms_mkdn",
            "force_markdn_week",
            "new_periods allowed_markdn_periods",
        )
        .distinct()
    )


def new_headers(
    plans: DataFrame,
    policies: DataFrame,
    calendar: DataFrame,
    delay_weeks: int,
    fixed: DataFrame | None,
    run_date: date,
) -> DataFrame:
    """Build the header rows that tell the price optimizer to add each plan with a policy.

    A header uses the periods that `build_plan_periods` gives its name and forced week, if any.
    """
    plans_with_periods = with_periods(
        plans.join(policies, list(PLAN_KEYS)), calendar, delay_weeks, fixed
    )
    custom_periods = F.collect_set(
        F.when(F.expr(_HAS_OWN_PERIODS), F.struct("new_periods"))
    )
    periods_sql = "if(_own IS NULL, allowed_markdn_periods, _own.new_periods)"
    return (
        plans_with_periods.withColumn(
            "_own",
            custom_periods.over(Window.partitionBy(*PLAN_KEYS, "force_markdn_week")),
        )
        .withColumn("_own", F.explode_outer("_own"))
        .withColumns(
            {
                "mdo_plan_nm": truncate_name("mdo_plan_nm"),
                "mdo_plan_desc": truncate_name("mdo_plan_desc"),
                "allowed_markdn_periods": F.expr(periods_sql),
                "action_cd": F.lit(ADD),
                "status": F.lit(WAITING),
                "source": F.lit(SOURCE),
                "update_dt": F.lit(run_date),
            }
        )
        .selectExpr(*HEADER_COLUMNS)
        .distinct()
    )


def get_products_with_override(
    plan_products: DataFrame,
    policies: DataFrame,
    partitioning: ProductPartitioning = ProductPartitioning(),
) -> DataFrame:
    """Return products in plans with a policy, deduplicated per truncated header plan name."""
    return (
        plan_products.join(policies, list(PLAN_KEYS), "left_semi")
        .select(truncate_name("mdo_plan_nm").alias("mdo_plan_nm"), *PRODUCT_GROUP_KEYS)
        .transform(partitioning.by_product)
        .distinct()
    )

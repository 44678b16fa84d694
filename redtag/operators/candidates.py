"""Build candidates: products that are eligible to start a plan in a cluster group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.functions.text import concat_null_as_empty
from redtag.keys import (
    CANDIDATE_KEYS,
    HIERARCHY_KEYS,
    PLAN_GROUP_KEYS,
    PRODUCT_KEYS,
    SLICE_KEYS,
)
from redtag.operators.joins import broadcast_if_small, lookup
from redtag.sources.schemas import CANDIDATE_LOG

_RECEIPT_DATE_COLUMNS = ("first_received", "last_received")
_STYLE_RECEIPT_KEYS = ("style", "cluster_group_id", *SLICE_KEYS, *PLAN_GROUP_KEYS)


def build_plan_description() -> Column:
    """Concatenate group, department and class IDs and names. A plan group replaces the class."""
    scope_label = F.when(
        F.col("mdo_value").isNull(), concat_null_as_empty(" ", "class", "class_name")
    ).otherwise(concat_null_as_empty(" ", F.lit("MLT"), "mdo_value", "mdo_value_desc"))
    return concat_null_as_empty(
        " ", "group_no", "group_name", "dept", "dept_name", scope_label
    )


def build_candidates(
    unplanned_receipts: DataFrame, products: DataFrame, classes: DataFrame
) -> DataFrame:
    """Build a candidate per unplanned product, cluster group and plan group in planned departments.

    Products in a plan group get class 0 because their plan spans classes. Both sides of the
    product join have only a few rows per join key.
    """
    planned_classes = classes.filter("send_to_mdo = 'Y' AND group_no IS NOT NULL")
    return (
        unplanned_receipts.join(
            products.filter("allowed").drop("chain_id"), list(PRODUCT_KEYS)
        )
        .join(broadcast_if_small(planned_classes), ["dept", "class"])
        .withColumns(
            {
                "mdo_plan_desc": build_plan_description(),
                "class": F.expr("if(mdo_value IS NULL, class, 0)"),
            }
        )
        .selectExpr(
            *CANDIDATE_KEYS,
            *SLICE_KEYS,
            *HIERARCHY_KEYS,
            "mdo_value_desc",
            "mdo_plan_desc",
            *_RECEIPT_DATE_COLUMNS,
            "pair_cnt",
        )
    )


def aggregate_style_receipts(candidates: DataFrame) -> DataFrame:
    """Return min first_received and max last_received for a style's colours that start together."""
    return candidates.groupBy(*_STYLE_RECEIPT_KEYS).agg(
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def align_style_receipts(
    candidates: DataFrame, style_receipts: DataFrame | None = None
) -> DataFrame:
    """Replace each candidate's receipt dates with those from `aggregate_style_receipts`.

    Pass ``style_receipts`` to use a precomputed aggregate, which may include extra columns.
    """
    style_receipts = (
        aggregate_style_receipts(candidates)
        if style_receipts is None
        else style_receipts
    )
    return lookup(
        candidates.drop(*_RECEIPT_DATE_COLUMNS),
        style_receipts,
        _STYLE_RECEIPT_KEYS,
        nulls_alike=True,
    )


def align_group_receipts(candidates: DataFrame) -> DataFrame:
    """Set both receipt dates of plan group products to their minimum per group and department."""
    group_keys = (*SLICE_KEYS, "dept", *PLAN_GROUP_KEYS)
    group_candidates = candidates.filter("mdo_uda IS NOT NULL")
    group_dates = group_candidates.groupBy(*group_keys).agg(
        *(F.min(name).alias(name) for name in _RECEIPT_DATE_COLUMNS)
    )
    aligned = lookup(
        group_candidates.drop(*_RECEIPT_DATE_COLUMNS),
        group_dates,
        group_keys,
        nulls_alike=True,
    )
    return candidates.filter("mdo_uda IS NULL").unionByName(aligned)


def build_candidate_log(candidates: DataFrame) -> DataFrame:
    """Return the candidates' distinct merchandise attribute combinations for the rule audits."""
    return candidates.select(*CANDIDATE_LOG.names).distinct()

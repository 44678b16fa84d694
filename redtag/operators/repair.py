"""Split legacy plan rows into valid and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.text import truncate_name
from redtag.keys import PLAN_KEYS
from redtag.operators.copies import explode_copies
from redtag.operators.joins import flag_matches, lookup

ORPHAN, REPEAT = "orphan", "repeat"

_COUNT_COLUMNS = ("copies", "orphaned", "relinked")


def count_header_copies(headers: DataFrame) -> DataFrame:
    """Deduplicate headers and count the copies of each."""
    row_counts = headers.groupBy(*headers.columns).agg(F.count("*").alias("copies"))
    return row_counts.withColumns(
        {"orphaned": F.lit(False), "relinked": F.lit(0).cast("long")}
    )


def relink_and_count_members(members: DataFrame, headers: DataFrame) -> DataFrame:
    """Relink and deduplicate members, counting the total and relinked copies of each.

    A member whose plan name has no header is relinked to the truncated name if that has a header,
    and is flagged as orphaned otherwise. This is resolved per name so members are joined only once.
    """
    names = (
        members.select(*PLAN_KEYS)
        .distinct()
        .withColumn("cut_nm", truncate_name("mdo_plan_nm"))
    )
    names = flag_matches(names, headers, PLAN_KEYS, "headed")
    names = flag_matches(
        names, headers.selectExpr("mdo_plan_nm AS cut_nm"), ["cut_nm"], "cut_headed"
    )
    name_mapping = names.selectExpr(
        *PLAN_KEYS,
        "CASE WHEN headed THEN mdo_plan_nm WHEN cut_headed THEN cut_nm END AS home",
    )
    return (
        lookup(members, name_mapping, PLAN_KEYS)
        .withColumns(
            {"orphaned": F.isnull("home"), "renamed": F.expr("home <> mdo_plan_nm")}
        )
        .withColumn("mdo_plan_nm", F.coalesce("home", "mdo_plan_nm"))
        .groupBy(*members.columns, "orphaned")
        .agg(F.count("*").alias("copies"), F.count_if("renamed").alias("relinked"))
    )


def get_valid_rows(row_counts: DataFrame) -> DataFrame:
    """Return the deduplicated rows, excluding orphans."""
    return row_counts.filter("NOT orphaned").drop(*_COUNT_COLUMNS)


def get_quarantined_rows(row_counts: DataFrame) -> DataFrame:
    """Return all orphaned rows and the extra copies of other rows, with a quarantine reason."""
    quarantined = row_counts.withColumns(
        {
            "reason": F.when(F.col("orphaned"), ORPHAN).otherwise(REPEAT),
            "copies": F.expr("if(orphaned, copies, copies - 1)"),
        }
    )
    return explode_copies(quarantined).drop(*_COUNT_COLUMNS)


def count_repairs(row_counts: DataFrame) -> DataFrame:
    """Count the valid, orphaned, duplicate and relinked rows per plan name."""
    return row_counts.groupBy(*PLAN_KEYS).agg(
        F.expr("count_if(NOT orphaned) AS kept_cnt"),
        F.expr("sum(if(orphaned, copies, 0)) AS orphan_cnt"),
        F.expr("sum(if(orphaned, 0, copies - 1)) AS repeat_cnt"),
        F.expr("sum(relinked) AS relinked_cnt"),
    )

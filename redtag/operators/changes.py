"""Compute member table changes using only the affected rows.

A job selects those rows with `concerned`, updates them like any other members, and passes them to
`build_member_changes`. The resulting change set maps each old row to its new version. It can be
applied to stored rows or converted to deltas for a change log. Rows are compared on all columns
using null-safe equality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.operators.copies import explode_copies
from redtag.operators.joins import key_hash, lookup
from redtag.sources.schemas import MEMBER_COLUMNS

_MEMBER_STRUCT = f"struct({', '.join(MEMBER_COLUMNS)})"


def concerned(*selections: DataFrame) -> DataFrame:
    """Union and deduplicate member selections, each of which must have all copies of a row or none.

    Each output row has its occurrence count in ``copies`` and its original values in ``before``.
    """
    tagged_selections = (
        df.withColumn("why", F.lit(i)) for i, df in enumerate(selections)
    )
    counts_sql = ", ".join(f"count_if(why = {i})" for i in range(len(selections)))
    return (
        reduce(DataFrame.unionByName, tagged_selections)
        .groupBy(*MEMBER_COLUMNS)
        .agg(
            F.expr(f"greatest({counts_sql}, 0) AS copies"),
            F.expr(f"{_MEMBER_STRUCT} AS before"),
        )
    )


def build_member_changes(updated_members: DataFrame, stays: str = "true") -> DataFrame:
    """Return ``before``, ``after`` and ``copies`` for each affected member that changed.

    ``after`` is null for deleted members, which are those that fail the SQL predicate ``stays``.
    """
    changes = updated_members.selectExpr(
        "before", f"if({stays}, {_MEMBER_STRUCT}, NULL) AS after", "copies"
    )
    return changes.filter("NOT before <=> after")


def apply_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply updates and deletes to the member table or any subset of it.

    The join key is the full row, prefixed with its hash. The sort can then resolve almost every
    comparison on the hash, instead of comparing the long plan names that members share.
    """
    flagged_changes = changes.selectExpr("before.*", "after", "true AS changed")
    row_hash = key_hash(members, MEMBER_COLUMNS)
    members, flagged_changes = (
        df.withColumn("_hash", row_hash) for df in (members, flagged_changes)
    )
    return (
        lookup(members, flagged_changes, ("_hash", *MEMBER_COLUMNS), nulls_alike=True)
        .filter("changed IS NULL OR after IS NOT NULL")
        .selectExpr(
            *(f"if(changed, after.{name}, {name}) AS {name}" for name in MEMBER_COLUMNS)
        )
    )


def changes_to_deltas(changes: DataFrame) -> DataFrame:
    """Return each distinct member's net change in row count as ``row_delta``, omitting zeros."""
    return (
        changes.selectExpr(
            "stack(2, before, -copies, after, copies) AS (member, row_delta)"
        )
        .filter("member IS NOT NULL")
        .select("member.*", "row_delta")
        .groupBy(*MEMBER_COLUMNS)
        .agg(F.sum("row_delta").alias("row_delta"))
        .filter("row_delta <> 0")
    )


def apply_deltas(members: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas from one or more jobs. Only members with a negative delta are recounted."""
    removals = deltas.filter("row_delta < 0").select(*MEMBER_COLUMNS)
    unaffected_members, affected_members = (
        lookup(members, removals, MEMBER_COLUMNS, how, nulls_alike=True)
        for how in ("anti", "semi")
    )
    member_counts = (
        affected_members.withColumn("row_delta", F.lit(1))
        .unionByName(deltas.select(*MEMBER_COLUMNS, "row_delta"))
        .groupBy(*MEMBER_COLUMNS)
        .agg(F.sum("row_delta").alias("copies"))
    )
    return unaffected_members.unionByName(explode_copies(member_counts))


def revert_deltas(members: DataFrame, deltas: DataFrame) -> DataFrame:
    """Roll the members back to their state before the deltas were applied."""
    return apply_deltas(members, deltas.withColumn("row_delta", -F.col("row_delta")))

"""Validate and deduplicate weekly snapshots, and compact them into a status history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import all_present
from redtag.keys import GEO_PROD, PRODUCT_KEYS
from redtag.operators.copies import COPIES_PER_CHUNK, explode_copies
from redtag.operators.joins import flag_matches, lookup
from redtag.operators.layout import repartition_for_grouping

ACCEPTED = "accepted"

_SNAPSHOT_KEY = ("snapshot_dt", *GEO_PROD)


def _rejection_reason() -> Column:
    return F.expr(
        f"""CASE WHEN NOT {all_present((*GEO_PROD, *PRODUCT_KEYS, "loc"))} THEN 'null_key'
                 WHEN status IN ('ACTIVE', 'CLEARANCE', 'INACTIVE') THEN NULL
                 ELSE 'bad_status'
            END"""
    )


def filter_valid_rows(snapshots: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a recognised status."""
    return snapshots.filter(_rejection_reason().isNull())


def shared_keys(valid_rows: DataFrame) -> DataFrame:
    """Return the keys duplicated within a snapshot. Only their rows need further validation."""
    keys = repartition_for_grouping(valid_rows.select(*_SNAPSHOT_KEY), _SNAPSHOT_KEY)
    return keys.groupBy(*_SNAPSHOT_KEY).count().filter("count > 1").drop("count")


def validate_rows(snapshots: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add verdict: a rejection reason, accepted, or null for a valid row with a duplicate key."""
    flagged = lookup(
        snapshots, duplicate_keys.withColumn("_shared", F.lit(True)), _SNAPSHOT_KEY
    )
    verdict = F.coalesce(_rejection_reason(), F.when(F.isnull("_shared"), ACCEPTED))
    return flagged.withColumn("verdict", verdict).drop("_shared")


def row_versions(df: DataFrame) -> DataFrame:
    """The distinct rows, each with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def flag_key_conflicts(versions: DataFrame) -> DataFrame:
    """Mark each distinct row as a conflict if a different row has the same key, else accepted."""
    flagged = flag_matches(versions, shared_keys(versions), _SNAPSHOT_KEY, "conflict")
    verdict = F.expr(f"if(conflict, 'conflict', '{ACCEPTED}')")
    return flagged.withColumn("verdict", verdict).drop("copies", "conflict")


def get_duplicate_rows(
    versions: DataFrame, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Return the exact duplicates of each row, excluding the first occurrence."""
    duplicates = explode_copies(
        versions.withColumn("copies", F.col("copies") - 1), chunk_size
    )
    return duplicates.withColumn("verdict", F.lit("repeat"))


def status_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per geo-product pair and run of consecutive weeks with the same status.

    This is a gaps-and-islands problem. Each date and status is encoded as an integer in ``marks``
    (4 * epoch day + status code), so the same status a week later is 28 higher. One aggregation
    collects each pair's values into an array whose size is bounded by the calendar. A run starts
    at a value with no predecessor and ends at one with no successor.
    """
    status_code = "CASE status WHEN 'CLEARANCE' THEN 2 WHEN 'ACTIVE' THEN 1 ELSE 0 END"
    is_last_of_day = "NOT shiftright(m, 2) <=> shiftright(get(marks, i + 1), 2)"
    max_per_day = f"filter(marks, (m, i) -> {is_last_of_day})"

    def build_bounds_sql(step: int) -> str:
        bounds = f"array_except(marks, transform(marks, m -> m + {step}))"
        return (
            f"sort_array(transform({bounds}, m -> struct(pmod(m, 28), m AS mark))).mark"
        )

    return (
        snapshots.filter(all_present(GEO_PROD))
        .groupBy(*GEO_PROD)
        .agg(
            F.expr(
                f"sort_array(collect_set(4L * unix_date(snapshot_dt) + {status_code})) AS marks"
            )
        )
        .withColumn("marks", F.expr(max_per_day))
        .selectExpr(
            *GEO_PROD,
            f"inline(arrays_zip({build_bounds_sql(28)}, {build_bounds_sql(-28)})) (first, last)",
        )
        .selectExpr(
            *GEO_PROD,
            "date_from_unix_date(int(shiftright(first, 2))) AS from_dt",
            "date_from_unix_date(int(shiftright(last, 2))) AS to_dt",
            "array('OTHER', 'ACTIVE', 'CLEARANCE')[int(first & 3)] AS status",
            "(last - first) div 28 + 1 AS week_cnt",
        )
    )

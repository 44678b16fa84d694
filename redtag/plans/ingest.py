"""Jobs that validate and compact the inputs, writing their tables to the output folder."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.operators import integrity, snapshots
from redtag.plans.run import Run
from redtag.sources.files import HadoopFileSystem
from redtag.sources.scratch import materialize
from redtag.sources.store import PART

CLEAN_SNAPSHOTS = "clean_snapshots"
SNAPSHOT_QUARANTINE = "snapshot_quarantine"

_DUPLICATE_KEYS_TABLE = "shared_keys"


def load_snapshots(run: Run, dates: Collection[date] | None = None) -> None:
    """Load the snapshots for the given dates (default: all) into clean and quarantine tables.

    Both tables are partitioned by date, and reloading a date overwrites only that partition in
    each. Most rows are routed in a single pass; only rows with duplicate keys need a second one.
    """
    run.inputs.check(["geo_prod"])
    raw = run.inputs.table("geo_prod")
    if dates is not None:
        raw = raw.filter(F.col("snapshot_dt").isin(list(dates)))
    duplicate_keys = materialize(
        snapshots.shared_keys(snapshots.filter_valid_rows(raw)), "shared_keys"
    )
    validated = snapshots.validate_rows(raw, duplicate_keys)
    with run.outputs.publish(run.step("load_snapshots")) as draft:
        folder = draft.new_folder("snapshot_loads")
        _write_by_verdict(validated, folder)
        if HadoopFileSystem(run.spark, folder).exists(
            duplicates_path := f"{folder}/table={_DUPLICATE_KEYS_TABLE}"
        ):
            duplicates = run.spark.read.schema(raw.schema).parquet(
                duplicates_path, recursiveFileLookup=True
            )
            versions = materialize(snapshots.row_versions(duplicates), "row_versions")
            flagged = snapshots.flag_key_conflicts(versions)
            _write_by_verdict(
                flagged.unionByName(snapshots.get_duplicate_rows(versions)), folder
            )
        schemas = {CLEAN_SNAPSHOTS: raw.schema, SNAPSHOT_QUARANTINE: validated.schema}
        written_partitions = {
            table: draft.adopt_parts(table, schema, f"{folder}/table={table}")
            for table, schema in schemas.items()
        }
        loaded_dates = {str(day) for day in dates or ()}.union(
            *written_partitions.values()
        )
        for table, partitions in written_partitions.items():
            draft.forget(table, loaded_dates.difference(partitions))


def _write_by_verdict(df: DataFrame, folder: str) -> None:
    target_table = (
        F.when(F.isnull("verdict"), _DUPLICATE_KEYS_TABLE)
        .when(F.col("verdict") == snapshots.ACCEPTED, CLEAN_SNAPSHOTS)
        .otherwise(SNAPSHOT_QUARANTINE)
    )
    routed = df.withColumns({"table": target_table, PART: F.col("snapshot_dt")})
    routed.write.mode("append").partitionBy("table", PART).parquet(folder)


def validate_references(run: Run) -> DataFrame:
    """Write the item and store ids missing from the master data to the unknown_ids table."""
    with run.outputs.publish(run.step("validate_references")) as draft:
        return draft.replace("unknown_ids", integrity.unknown_ids(run.inputs.table))


def write_status_history(run: Run) -> DataFrame:
    """Compact the snapshots into status intervals and write them to the status_history table."""
    with run.outputs.publish(run.step("status_history")) as draft:
        return draft.replace(
            "status_history", snapshots.status_history(run.inputs.snapshots)
        )

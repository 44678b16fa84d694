"""Tests for how often jobs scan, shuffle and write the largest tables.

Size thresholds are disabled so that no table that grows with the data is treated as small. The
counts come from a separate Spark application, because the shared session has no event log.
"""

import json
import subprocess
import sys
from collections import defaultdict
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from redtag.queries.catalog import get_all_queries
from redtag.session import build_session, run_in_parallel
from redtag.sources import files
from tests.support import RUN_DATE, create_input_database

MEASURED_JOBS = (
    "create_plans maintain_plans load_snapshots export_snapshot_history".split()
)
MEASURED_JOBS += ["status_history", "approx_plan_sizes"]

FORCE_BLOOM_FILTER_CONFIG = {
    "applicationSideScanSizeThreshold": 0,
    "expectedNumItems": 10_000,
    "numBits": 100_000,
}

METRICS = {
    "internal.metrics.input.recordsRead": "read",
    "internal.metrics.shuffle.write.recordsWritten": "shuffled",
    "internal.metrics.output.recordsWritten": "written",
}


def run_with_event_log(input_dir: str, folder: str) -> None:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.checkpoint.dir": f"{folder}/checkpoints",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session("local[4]", options)
    files.SINGLE_PARTITION_MAX_BYTES = 0
    bloom_filter_session = spark.newSession()
    for option, value in FORCE_BLOOM_FILTER_CONFIG.items():
        bloom_filter_session.conf.set(
            f"spark.sql.optimizer.runtime.bloomFilter.{option}", value
        )

    def run_query(name: str) -> None:
        spark.sparkContext.setLocalProperty("measured", name)
        result_df = get_all_queries()[name](
            bloom_filter_session if name == "maintain_plans" else spark, input_dir
        )
        pq.write_table(result_df.toArrow(), f"{folder}/{name}.parquet")

    run_in_parallel(spark, *(partial(run_query, name) for name in MEASURED_JOBS))
    spark.stop()


@pytest.fixture(scope="module")
def folder(sample_dir, tmp_path_factory):
    """Run the queries in a subprocess and return the directory with the event log and results."""
    output_dir = tmp_path_factory.mktemp("events")
    command = [sys.executable, "-m", __name__, sample_dir, str(output_dir)]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=900)
    return output_dir


@pytest.fixture(scope="module")
def passes(sample_dir, folder):
    """Return a function that counts a query's passes over a table.

    A pass is a stage that read, shuffled or wrote more than a fraction of the table's row count.
    """
    query_by_stage = {}
    stage_row_counts = defaultdict(list)
    for event in map(json.loads, next(folder.glob("local-*")).open(encoding="utf-8")):
        if event["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "measured"
            )
        elif event["Event"] == "SparkListenerStageCompleted":
            query = query_by_stage[event["Stage Info"]["Stage ID"]]
            for metric in event["Stage Info"]["Accumulables"]:
                if metric["Name"] in METRICS:
                    stage_row_counts[query, METRICS[metric["Name"]]].append(
                        metric["Value"]
                    )
    input_db = create_input_database(sample_dir)

    def count_passes(
        query: str, action: str, table: str, min_fraction: float = 0.5
    ) -> int:
        [(total_rows,)] = input_db.sql(f"SELECT count(*) FROM {table}").fetchall()
        return sum(
            row_count > min_fraction * total_rows
            for row_count in stage_row_counts[query, action]
        )

    return count_passes


def test_maintain_plans_writes_members_once(passes):
    assert passes("maintain_plans", "written", "plan_members") == 1


def test_create_plans_shuffles_snapshot_once_and_writes_geo_prods_once(passes):
    for action in ("shuffled", "written"):
        assert (
            passes("create_plans", action, f"geo_prod WHERE snapshot_dt = '{RUN_DATE}'")
            == 1
        )


def test_load_snapshots_shuffles_keys_once_and_rows_once(passes):
    assert passes("load_snapshots", "shuffled", "geo_prod") == 2
    assert passes("load_snapshots", "written", "geo_prod") == 1
    # Two scans of the input, plus one scan of the output to count the written rows.
    assert passes("load_snapshots", "read", "geo_prod") == 3


@pytest.mark.parametrize("query", ["export_snapshot_history", "status_history"])
def test_history_queries_shuffle_snapshots_once(passes, query):
    assert passes(query, "shuffled", "geo_prod", 0.25) == 1


def test_approx_plan_sizes_aggregates_before_shuffling(passes):
    assert passes("approx_plan_sizes", "read", "geo_prod") == 1
    assert passes("approx_plan_sizes", "shuffled", "geo_prod", 0.25) == 0


if __name__ == "__main__":
    run_with_event_log(*sys.argv[1:])

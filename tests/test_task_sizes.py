"""Tests for per-task sorting and memory requirements on large tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from redtag.operators import changes, classification, holds, joins, layout, snapshots
from redtag.plans.week import PlanningWeek
from redtag.sources.scratch import materialize
from redtag.sources.store import TableStore
from redtag.streaming import tables
from tests.shop import RetailScenario
from tests.support import (
    RUN_DATE,
    simulate_large_data,
    bag,
    run_date_plus,
    get_executed_plan,
    create_df,
    table,
)


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(layout, "_STORED_BYTES_PER_TASK", 1_000)


def has_map_side_aggregation(df, key_pattern: str) -> bool:
    """Return whether the plan aggregates by a matching key before shuffling on it."""
    operator_pattern = (
        rf"(Aggregate\(keys?=\[|Exchange hashpartitioning\()(?:{key_pattern})"
    )
    return re.findall(operator_pattern, get_executed_plan(df))[-1].startswith(
        "Aggregate"
    )


def get_sort_merge_join_keys(df) -> str:
    return re.search(r"SortMergeJoin\S* \[(.*?)\]", get_executed_plan(df))[1]


def test_apply_changes_uses_hash_as_leading_join_key(spark):
    rows = [("A", 1, 1), ("A", 1, 1), ("A", 1, None), ("A", None, 1)]
    members_df = table(spark, "plan_members", *rows).drop("archived")
    updates_df = changes.concerned(members_df.filter("geo_id = 1")).withColumn(
        "mdo_plan_nm", F.lit("B")
    )
    with simulate_large_data(spark):
        result_df = changes.apply_changes(
            members_df, changes.build_member_changes(updates_df)
        )
        assert "_hash" in get_sort_merge_join_keys(result_df).split(",")[0]
        actual = bag(result_df, "mdo_plan_nm", "geo_id", "prod_id")
    assert actual == {("B", 1, 1): 2, ("B", 1, None): 1, ("A", None, 1): 1}


def test_filter_by_keys_joins_on_single_hash_and_handles_collisions(spark, monkeypatch):
    df = create_df(
        spark, "id long, name string", (1, "a"), (1, "b"), (3, "a"), (1, None)
    )
    keys_df = create_df(spark, "id int, name string", (1, "a"), (1, "a"), (1, None))
    with simulate_large_data(spark):
        filtered_df = joins.filter_by_keys(df, keys_df)
        assert re.fullmatch(
            r"xxhash64\([^()]*\)", get_sort_merge_join_keys(filtered_df)
        )
        assert bag(filtered_df) == {(1, "a"): 1}
    monkeypatch.setattr(joins, "key_hash", lambda *_: F.col("id") % 2)
    assert bag(joins.filter_by_keys(df, keys_df)) == {(1, "a"): 1}


def test_partition_count_scales_with_input_size(spark, tiny_tasks):
    small_df, large_df = (
        materialize(spark.range(0, num_rows, 1, 2), "ids")
        for num_rows in (10_000, 100_000)
    )
    small_partition_count, large_partition_count = (
        layout.repartition_for_grouping(df, ["id"]).rdd.getNumPartitions()
        for df in (small_df, large_df)
    )
    assert large_partition_count > 5 * small_partition_count


def test_status_regressions_avoid_map_side_aggregation(spark, tmp_path, tiny_tasks):
    scenario = (
        RetailScenario(tmp_path)
        .add_stock(1, [1, 2, None], [run_date_plus(-7)])
        .add_stock(1, [1], [RUN_DATE])
    )
    regressions_df = holds.status_regressions(
        scenario.run(spark).inputs.snapshots, RUN_DATE
    )
    assert not has_map_side_aggregation(regressions_df, "geo_id")
    assert bag(regressions_df, "store", "old_status", "new_status") == bag(
        [(2, 1, 0), (None, 1, 0)]
    )


def test_item_attributes_are_pivoted_without_sort(spark):
    pivoted_df = classification.pivot_item_attributes(
        create_df(
            spark, "item long, season_uda int, season_value int", (1, 10, 2), (2, 10, 3)
        ),
        create_df(spark, "item long, mdo_uda int, mdo_value int", (1, 25, 7)),
        create_df(spark, "item long, exclude_uda string", (2, "X"), (2, "X")),
    )
    assert bag(pivoted_df) == bag(
        [(1, 10, 2, 25, 7, None), (2, 10, 3, None, None, "X")]
    )
    assert "Sort" not in get_executed_plan(pivoted_df)


def test_new_pairs_are_aggregated_within_product_buckets(spark, tmp_path):
    scenario = (
        RetailScenario(tmp_path)
        .add_style(1, "SL")
        .add_stock(1, [1, 1, 2], [RUN_DATE])
        .add_stock(2, [1], [RUN_DATE])
    )
    week = PlanningWeek(scenario.run(spark).inputs, RUN_DATE)
    week.layout = layout.ProductPartitioning(buckets=3)
    assert not has_map_side_aggregation(week.pairs, "geo_id|style")
    assert bag(week.new_pairs) == bag([(1, 1, 1, 1, 1), (2, 1, 1, 1, 2)])


def test_partitioned_write_avoids_sort(spark, tmp_path):
    storage_clause = f"USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}'"
    spark.sql(f"CREATE TABLE by_folder (id long, part long) {storage_clause}")
    (plan,) = spark.sql(
        "EXPLAIN INSERT INTO by_folder SELECT id, id % 3 FROM range(9)"
    ).first()
    spark.sql("DROP TABLE by_folder")
    assert "WriteFiles" in plan and "Sort" not in plan


def test_upsert_splits_oversized_bucket_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_ROWS_PER_TASK", 1_000)
    store = TableStore(spark, str(tmp_path))
    ids_table = tables.UpsertTable("ids", ["id"], lambda df: df.distinct(), buckets=2)
    for batch_df in (spark.range(10_000), spark.range(9_990, 10_010), spark.range(0)):
        with store.publish("ids") as txn:
            ids_table.upsert(txn, batch_df)
        partition_dirs = map(Path, store.current().parts("ids").values())
        files = [
            file for directory in partition_dirs for file in directory.glob("*.parquet")
        ]
        assert max(pq.read_metadata(file).num_rows for file in files) < 1_100
    assert bag(store.read("ids")) == bag(spark.range(10_010))


def test_duplicate_snapshot_key_check_avoids_map_side_aggregation(
    spark, tmp_path, tiny_tasks
):
    scenario = (
        RetailScenario(tmp_path)
        .add_stock(1, [1, 2, 2], [RUN_DATE])
        .add_stock(1, [1], [run_date_plus(-7)])
    )
    duplicate_keys_df = snapshots.shared_keys(
        scenario.run(spark).inputs.table("geo_prod")
    )
    assert not has_map_side_aggregation(duplicate_keys_df, "snapshot_dt")
    assert bag(duplicate_keys_df) == bag([(RUN_DATE, 2, 1)])


def test_materialized_pairs_are_priced_without_rescanning_snapshot(spark, tmp_path):
    scenario = (
        RetailScenario(tmp_path)
        .add_style(1, "SL")
        .add_stock(1, [1, 2], [RUN_DATE])
        .add_stock(2, [1], [RUN_DATE])
    )
    priced_df = (
        PlanningWeek(scenario.run(spark).inputs, RUN_DATE)
        .keep("store_pairs")
        .priced_pairs
    )
    assert not any("geo_prod.parquet" in path for path in priced_df.inputFiles())
    assert bag(priced_df, "style", "store", "at_kill_price") == bag(
        [(1, 1, False), (1, 2, False)]
    )

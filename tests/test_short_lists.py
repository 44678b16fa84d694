"""Tests that processing a few products or plans does not shuffle or recompute all the others."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from redtag.config import PlannerConfig, RunSettings
from redtag.operators import calendar, changes, joins, supply
from redtag.plans import members, planning, upkeep
from redtag.sources.scratch import materialize
from tests.shop import RetailScenario
from tests.support import (
    RUN_DATE,
    simulate_large_data,
    bag,
    collect_by_key,
    run_date_plus,
    get_executed_plan,
    fiscal_weeks,
    create_df,
    table,
    with_options,
)

KEYS_SCHEMA = "style long, name string"


@pytest.fixture
def measured(spark, monkeypatch):
    """Lower the size thresholds so that no table is broadcast based on its file size."""
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    with with_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def test_join_keys_are_broadcast_only_within_size_limit(spark, measured, monkeypatch):
    df = create_df(spark, KEYS_SCHEMA, (1, "a"), (1, "a"), (2, "b"), (3, None))
    keys_df = materialize(
        create_df(spark, KEYS_SCHEMA, *[(1, "a")] * 50, (1, None), (1, "c" * 500)),
        "keys",
    )
    for max_bytes, expected_join in [
        (1_000, "BroadcastHashJoin"),
        (500, "SortMergeJoin"),
    ]:
        monkeypatch.setattr(joins, "_SHORT_LIST_BYTES", max_bytes)
        filtered_df = joins.filter_by_keys(
            df, joins.select_join_keys(keys_df, ["name"])
        )
        assert expected_join in get_executed_plan(filtered_df)
        assert bag(filtered_df) == {(1, "a"): 2}


def test_join_keys_are_not_broadcast_when_broadcasts_are_disabled(spark):
    with simulate_large_data(spark):
        assert not joins.can_broadcast_keys(materialize(spark.range(1), "keys"))


def test_split_by_keys_neither_drops_nor_duplicates_rows(spark, measured, monkeypatch):
    df = create_df(
        spark, KEYS_SCHEMA, (1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c")
    )
    keys_df = create_df(spark, "style int", (1,), (1,), (None,), (9,))
    selected_rows, remaining_rows = map(
        bag, joins.split_by_keys(df, keys_df, ["style"])
    )
    assert (selected_rows, remaining_rows) == (
        {(1, "a"): 2, (None, "c"): 1},
        {(2, "b"): 2},
    )
    monkeypatch.setattr(joins, "_SHORT_LIST_BYTES", 0)
    selected_rows, remaining_rows = map(
        bag, joins.split_by_keys(df, keys_df, ["style"])
    )
    assert (selected_rows, remaining_rows) == (bag(df), {})


def test_members_of_unchanged_products_are_copied_to_separate_file(
    spark, tmp_path, measured
):
    scenario = RetailScenario(tmp_path)
    member_rows = [
        ("A", n, 1, style, 1, n, 1, "S", 1) for style in (1, 2, 2, None) for n in (1, 2)
    ]
    scenario.tables["plan_members"] = [(*row, False) for row in member_rows]
    run = scenario.run(spark, PlannerConfig(member_buckets=1))
    with run.state.publish("rename") as draft:
        members.rewrite_members(run, draft, run.inputs.members)
        affected_df = changes.concerned(
            draft.read("members").filter("store = 1 AND NOT style <=> 2")
        )
        renamed_df = affected_df.withColumn("mdo_plan_nm", F.lit("B"))
        members.store_changes(run, draft, changes.build_member_changes(renamed_df))
    expected = [
        ("B", *row[1:]) if row[1] == 1 and row[3] != 2 else row for row in member_rows
    ]
    assert bag(run.state.read("members")) == bag(expected)
    (partition_dir,) = run.state.current().parts("members").values()
    arrow_tables = (
        pq.ParquetFile(path).read() for path in Path(partition_dir).glob("*.parquet")
    )
    assert sorted(
        (set(arrow_table["style"].to_pylist()) for arrow_table in arrow_tables), key=len
    ) == [{2}, {1, None}]


def test_products_are_recomputed_only_after_items_are_reclassified(spark, tmp_path):
    run = (
        RetailScenario(tmp_path)
        .add_style(1, "SL")
        .add_stock(1, [1], [RUN_DATE])
        .run(spark)
    )
    planning.classify_items(run)
    planning.find_eligible(run)
    stored_df = planning.load_latest_week(run, run.state.current()).products
    assert all("/products/" in path for path in stored_df.inputFiles())
    planning.classify_items(run)
    recomputed_df = planning.load_latest_week(run, run.state.current()).products
    assert any("/classified_skus/" in path for path in recomputed_df.inputFiles())
    assert bag(stored_df) == bag(recomputed_df) != {}


def test_supply_checks_do_not_generate_date_sequences(spark):
    due_weeks_by_style = {
        1: [run_date_plus(-1), run_date_plus(29)],
        2: [RUN_DATE],
        3: [run_date_plus(-7), run_date_plus(28)],
        4: [],
        5: None,
    }
    matches_df = create_df(
        spark, "style long, due_weeks array<date>", *due_weeks_by_style.items()
    ).selectExpr(
        "*",
        f"DATE '{run_date_plus(-7)}' AS last_received",
        "7 AS sell_days",
        "1 AS chain_id",
        "'FAB' AS merch_type",
        "'N' AS pcms_mkdn",
        "false AS stock_blocked",
    )
    checked_df = supply.apply_supply_checks(
        materialize(matches_df, "matches"), RunSettings(), 6
    )
    assert collect_by_key(checked_df, "style", "passes") == {
        1: True,
        2: False,
        3: False,
        4: True,
        5: True,
    }
    assert "sequence(" not in get_executed_plan(checked_df)


def test_period_overrides_join_to_plans_without_shuffle(spark):
    key_schema = "group_no int, start_dt date, end_dt date, force_markdn_week int"
    plans_df = create_df(
        spark,
        f"id int, {key_schema}",
        *((n, 1, RUN_DATE, run_date_plus(17 + n)) for n in (1, 2, 3)),
    )
    overrides_df = create_df(
        spark,
        f"periods string, {key_schema}",
        ("own", 1, RUN_DATE, run_date_plus(18)),
        (None, 1, RUN_DATE, run_date_plus(19)),
    )
    weeks_df = materialize(table(spark, "fiscal_weeks", *fiscal_weeks()), "weeks")
    with simulate_large_data(spark):
        result_df = calendar.with_periods(
            plans_df, weeks_df, 1, materialize(overrides_df, "periods")
        )
        assert "SortMergeJoin" not in get_executed_plan(result_df)
        assert collect_by_key(result_df, "id", "new_periods") == {
            1: "own",
            2: None,
            3: "0101",
        }


def test_refresh_periods_joins_plans_to_members_without_sort_merge_join(
    spark, tmp_path, measured, monkeypatch
):
    scenario = RetailScenario(tmp_path)
    captured_changes = []
    forced_markdown_fields = {
        "group_no": 2,
        "start_dt": RUN_DATE,
        "end_dt": run_date_plus(19),
        "force_markdn_week": 2,
    }
    outdated_fields = {
        "allowed_markdn_periods": "9",
        "status": "S",
        "action_cd": 1,
        "archived": False,
    }
    scenario.tables["plan_headers"] = [
        {"mdo_plan_nm": "A"} | forced_markdown_fields | outdated_fields
    ]
    scenario.tables["plan_members"] = [
        (name, 1, 1, 1, 1, 1, 1, "S", 1, False) for name in "AAB"
    ]
    monkeypatch.setattr(
        upkeep,
        "store_changes",
        lambda run, draft, changes_df: captured_changes.append(changes_df),
    )
    upkeep.refresh_periods(scenario.run(spark))
    (resent_df,) = captured_changes
    assert "SortMergeJoin" not in get_executed_plan(resent_df)
    assert bag(resent_df, "after.mdo_plan_nm", "after.status", "copies") == {
        ("A", "N", 2): 1
    }

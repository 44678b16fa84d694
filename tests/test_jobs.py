"""Tests for job outputs, idempotency, failure recovery and handling of invalid usage."""

import re
from decimal import Decimal
from threading import Barrier

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from redtag.config import PlannerConfig, SplitLimits
from redtag.errors import SchemaError, SettingsError, StateError, StepFailed
from redtag.operators import assembly
from redtag.plans import audit, export, ingest, planning, preview, upkeep, weekly
from redtag.plans.run import PLAN_TABLES, Run
from redtag.queries import context
from redtag.queries.catalog import get_all_queries
from redtag.sources.calendars import SuppliedCalendars
from redtag.sources.schemas import SUPPLIED_CALENDARS
from tests.shop import FAB_PLAN, SEA_PLAN, RetailScenario
from tests.support import (
    RUN_DATE,
    simulate_large_data,
    bag,
    run_date_plus,
    get_executed_plan,
    create_df,
    values,
    with_options,
)


@pytest.fixture
def shop(tmp_path):
    return RetailScenario(tmp_path).add_style(1, "SL").add_stock(1, (1, 2), [RUN_DATE])


def make_interrupt_hook(job, failing_table):
    def on_write(step, table):
        if job in step and table == failing_table:
            raise ConnectionError("the cluster went away")

    return on_write


def test_plan_lifecycle_from_creation_to_purge(spark, shop):
    shop.add_stock(1, (1, 3), [run_date_plus(7)])
    folders = shop.folders()

    with pytest.raises(
        StepFailed, match="create_plans failed: ConnectionError: the cluster"
    ):
        weekly.backfill(
            spark,
            *folders,
            RUN_DATE,
            run_date_plus(7),
            on_write=make_interrupt_hook("create_plans", "headers"),
        )
    interrupted_state = shop.run(spark).state
    assert (
        interrupted_state.read("headers").isEmpty()
        and interrupted_state.read("members").isEmpty()
    )
    assert any("/headers/" in folder for folder in interrupted_state.unused_folders(99))

    first_run, second_run = weekly.backfill(spark, *folders, RUN_DATE, run_date_plus(7))
    columns = ("mdo_plan_nm", "end_dt", "status", "members_exported")
    assert bag(weekly.summarize_week(first_run), *columns) == bag(
        [(FAB_PLAN, run_date_plus(19), "S", 2)]
    )
    assert shop.feed("plans_20010604.txt") == [f"{FAB_PLAN}|1"]
    assert shop.feed("members_20010604.txt") == [
        f"{FAB_PLAN}|1|1|1",
        f"{FAB_PLAN}|2|1|1",
    ]

    # A week later, store 2 has stopped selling the product and store 3 has started.
    assert shop.feed("plans_20010611.txt") == []
    assert shop.feed("members_20010611.txt") == [
        f"{FAB_PLAN}|2|1|4",
        f"{FAB_PLAN}|3|1|1",
    ]
    assert bag(second_run.state.read("holds"), "store", "end_dt") == bag(
        [(2, run_date_plus(19))]
    )
    assert values(second_run.state.read("interface_counts"), "total_count") == [
        0,
        1,
        2,
        2,
    ]
    assert second_run.outputs.read("alerts").isEmpty()

    manifest_before_rerun = second_run.state.current().manifest
    weekly.backfill(spark, *folders, RUN_DATE, run_date_plus(7))
    assert second_run.state.current().manifest == manifest_before_rerun
    with pytest.raises(StateError, match="already advanced"):
        weekly.weekly_run(spark, *folders, run_date_plus(-7))

    def run_maintenance_and_count_rows(run_date):
        upkeep.maintain_plans(Run(spark, *folders, run_date))
        return {
            table: row_count
            for table in PLAN_TABLES
            if (row_count := second_run.state.read(table).count())
        }

    assert run_maintenance_and_count_rows(run_date_plus(56)) == {
        "header_archive": 1,
        "member_archive": 3,
    }
    assert run_maintenance_and_count_rows(run_date_plus(70)) == {}


def test_weekly_run_still_exports_after_premature_manual_jobs(spark, shop):
    plan_layout = [
        field for field in shop.setup["layout"] if field["file_name"] == "plans"
    ]
    wide_feed = {"tab_name": export.WIDE_PLAN_FEED, "file_name": "wide"}
    shop.setup["layout"] += [field | wide_feed for field in plan_layout]
    export.export_feed(shop.run(spark), export.MEMBER_FEED)
    upkeep.mark_sent(shop.run(spark))

    weekly.weekly_run(
        spark,
        *shop.folders(),
        RUN_DATE,
        PlannerConfig(extra_feeds=[export.WIDE_PLAN_FEED]),
    )
    assert len(shop.feed("members_20010604.txt")) == 2
    assert (
        shop.feed("wide_20010604.txt")
        == shop.feed("plans_20010604.txt")
        == [f"{FAB_PLAN}|1"]
    )


def test_slices_are_restartable_and_idempotent_and_match_full_run(spark, shop):
    shop.add_style(2, "SP").add_stock(2, (1,), [RUN_DATE]).add_style(3, "SL").add_stock(
        3, (1, 2), [RUN_DATE]
    )
    shop.add_style(4, "SL").add_stock(4, (1,), [RUN_DATE])
    active_plan = {
        "mdo_plan_nm": "running",
        "status": "S",
        "action_cd": 1,
        "archived": False,
    }
    shop.tables["plan_headers"].append(active_plan)
    shop.tables["plan_members"].append(("running", 1, 3, 3, 1, 1, 1, "S", 1, False))
    config = PlannerConfig(
        split=SplitLimits(bucket_size=1, product_limit=9, member_limit=3)
    )
    failing_run = shop.run(
        spark, config, make_interrupt_hook("create_plans", "headers")
    )
    run = shop.run(spark, config)

    def read_members():
        return bag(run.state.read("members"), "mdo_plan_nm", "style", "store")

    with pytest.raises(StateError, match="run classify_items first"):
        planning.create_plans(run)
    planning.classify_items(run)
    planning.find_eligible(run)
    planning.create_plans(run, ("SEA", "SP"))
    planning.find_eligible(run)
    with pytest.raises(ConnectionError):
        planning.create_plans(failing_run, ("FAB", "SL"))
    for slice_key in (("FAB", "SL"), ("SEA", "SP"), ("PSEA", "no such season")):
        planning.create_plans(run, slice_key)

    expected = bag(
        [
            ("running", 3, 1),
            ("running", 3, 2),
            (f"{FAB_PLAN}_ 1", 1, 1),
            (f"{FAB_PLAN}_ 1", 1, 2),
            (f"{FAB_PLAN}_ 2", 4, 1),
            (SEA_PLAN, 2, 1),
        ]
    )
    assert read_members() == expected
    assert bag(run.state.read("move_queue")) == bag([(2, 1, "SEA", "SP")])
    assert values(run.state.read("candidate_log"), "season_code") == ["SL", "SP"]

    planning.create_plans(run)
    assert read_members() == expected
    assert run.state.read("headers").count() == 4
    with pytest.raises(StateError, match="would repeat"):
        planning.create_plans(run, ("FAB", "SL"))
    upkeep.mark_sent(run, ["headers"])
    with pytest.raises(StateError, match="would repeat"):
        planning.create_plans(run)


def test_concurrent_slices_all_commit(spark, shop):
    shop.add_style(2, "SP").add_stock(2, (1,), [RUN_DATE])
    queued = [(7, 1, "SEA", "SP"), (8, 1, "SEA", "a/b"), (9, 1, "SEA", None)]
    shop.tables["plan_marks"] = [
        dict(zip(("style", "colour", "merch_type", "season_code"), row), kind="MOVE")
        for row in queued
    ]
    write_barrier = Barrier(3, timeout=300)

    def wait_for_all_writers(step, table):
        if planning.CREATE in step and table == "members":
            write_barrier.wait()

    run = shop.run(spark, on_write=wait_for_all_writers)
    planning.classify_items(run)
    planning.find_eligible(run)
    assert bag(planning.create_slices(run, at_once=3)) == bag(
        [
            ("FAB", "SL", 1, 2, 0, 1),
            ("SEA", "SP", 1, 1, 1, 1),
            ("SEA", "a/b", 0, 0, 0, 0),
        ]
    )
    assert values(run.state.read("headers"), "mdo_plan_nm") == [FAB_PLAN, SEA_PLAN]
    assert values(run.state.read("members"), "mdo_plan_nm") == [
        FAB_PLAN,
        FAB_PLAN,
        SEA_PLAN,
    ]
    assert bag(run.state.read("move_queue")) == bag([(2, 1, "SEA", "SP"), queued[2]])


def test_slice_prunes_partitions_and_avoids_shuffling_pairs(spark, shop):
    shop.add_style(2, "SP").add_stock(2, (1,), [RUN_DATE]).add_style(
        3, "SP", 2
    ).add_stock(3, (1, 1), [RUN_DATE])
    rule_scope = {"chain_id": 1, "group_no": 2, "dept": 1, "class": 2}
    shop.setup["override_rule"].append(rule_scope | {"final_disc_value": Decimal(40)})
    run = shop.run(spark)
    planning.classify_items(run)
    planning.find_eligible(run)
    state = run.state.current()
    assert bag(state.read("kill_price_items")) == bag([(3, 1, 1, 40, 40, 40.0)])
    assert values(state.read("eligible_pairs"), "style") == [1, 1, 2]
    (base_path,) = state.parts("priced_pairs").values()
    partition_paths = [
        *state.parts("eligible_pairs").values(),
        *state.parts("kill_price_items").values(),
    ]
    assert partition_paths == [
        f"{base_path}/at_kill_price={flag}" for flag in ("false", "true")
    ]

    week = planning.load_latest_week(run, state)
    week.narrow_to([("FAB", "SL")])
    products = create_df(
        spark, "style long, colour long, cluster_group_id int", (1, 1, 1), (2, 1, 1)
    )
    expanded = assembly.expand_to_stores(
        products, week.eligible_pairs, week.store_groups, week.layout
    )
    with simulate_large_data(spark), with_options(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ):
        executed_plan = get_executed_plan(expanded)
        assert bag(expanded, "style", "store") == bag([(1, 1), (1, 2)])
    above_scan, scan = executed_plan.split("FileScan")[:2]
    assert "SortMergeJoin" in above_scan and "Exchange" not in above_scan
    assert re.search(
        r"Bucketed: true.*PartitionFilters: \[[^]]*part#\d+ = FAB_SL", scan
    )


def test_skewed_product_is_planned_from_multiple_shards(spark, shop):
    shop.add_style(2, "SP").add_stock(2, (1, 2, 3), [RUN_DATE])
    stock = shop.tables["geo_prod"]
    stock += [
        (row[0], -n, *row[2:]) for row in stock[-3:] for n in range(1500)
    ] + stock[-1:] * 900
    run = shop.run(spark)
    _, members = planning.plan_week(run)
    skewed_counts = {(2, store): 1501 for store in (1, 2, 3)}
    assert bag(members, "style", "store") == {(1, 1): 1, (1, 2): 1} | skewed_counts
    assert values(run.state.read("crowded_products"), "style") == [2]
    assert len(bag(run.state.read("priced_pairs"), "shard")) > 1


def test_move_queue_refresh_overwrites_only_selected_partitions(spark, shop):
    shop.add_style(2, "SP").add_stock(2, (1,), [RUN_DATE])
    queued = [
        (n, 1, "SEA", season)
        for n, season in enumerate(["SP", "SU", "sp", "", None], 5)
    ]
    columns = ("style", "colour", "merch_type", "season_code")
    shop.tables["plan_marks"] = [
        dict(zip(columns, row), kind="MOVE") for row in queued * 2
    ]
    run = shop.run(spark)
    with run.state.publish("opening") as txn:
        run.take_over(txn, "move_queue")
    planning.refresh_move_queue(run, [("SEA", "SP"), ("SEA", "")])
    unchanged_rows = [queued[1], queued[2], queued[4]]
    assert bag(run.state.read("move_queue")) == bag(
        [(2, 1, "SEA", "SP"), *unchanged_rows, *unchanged_rows]
    )
    before = txn.parts("move_queue")
    after = run.state.current().parts("move_queue")
    assert len(before.items() & after.items()) == len(unchanged_rows)


def test_rule_change_preview_reports_added_dropped_and_changed_products(
    spark, shop, tmp_path
):
    for style in (2, 3, 4):
        shop.tables["merch_classes"].append(
            (1, style, *shop.tables["merch_classes"][0][2:])
        )
        shop.add_style(style, "SL", style).add_stock(style, (1,), [RUN_DATE])
    base_rule = shop.setup["parameter_rule"][0] | {"rank": 1}
    shop.setup["parameter_rule"].append(base_rule | {"class": 2, "min_selling_week": 9})
    proposal = RetailScenario(tmp_path / "proposal")
    proposal.setup["parameter_rule"].append(
        base_rule | {"class": 3, "plan_duration_week": 6}
    )
    rule_scope = {"chain_id": 1, "group_no": 2, "dept": 1, "class": 4}
    proposal.setup["override_rule"].append(
        rule_scope | {"final_disc_value": Decimal(40)}
    )
    run = shop.run(spark)

    changes = preview.preview_rule_change(
        run, proposal.run(spark).inputs.table("plan_setup")
    )
    plan_names = {n: FAB_PLAN.replace("-1-CL", f"-{n}-CL") for n in (2, 3, 4)}
    assert bag(changes) == bag(
        [
            (2, 1, 1, "added", [], [plan_names[2]]),
            (
                3,
                1,
                1,
                "changed",
                [plan_names[3]],
                [plan_names[3].replace("01064", "01071")],
            ),
            (4, 1, 1, "dropped", [plan_names[4]], []),
        ]
    )
    assert not (tmp_path / "state").exists()
    with pytest.raises(SchemaError, match="plan_setup.setup_id is missing"):
        preview.preview_rule_change(run, spark.range(1))


def test_supplied_calendars_override_derived_values(spark, shop):
    shop.add_style(2, "SP").add_stock(2, (1,), [RUN_DATE])
    shop.tables["price_changes"].append((1, "D", RUN_DATE, 1, 1, 1, "K"))
    shop.setup["override_rule"].append(
        {"season_code": "SP", "rank": 1, "force_markdn_week": 1}
    )
    schedule_fields = {
        "group_no": 2,
        "start_dt": run_date_plus(-7),
        "end_dt": run_date_plus(19),
        "force_markdn_week": 2,
    }
    sent_fields = {
        "status": "S",
        "action_cd": 1,
        "archived": False,
        "allowed_markdn_periods": "0201",
    }
    shop.tables["plan_headers"].append(
        {"mdo_plan_nm": "stored"} | schedule_fields | sent_fields
    )
    calendar_rows = {
        "outdates": [
            (9, 1, RUN_DATE, run_date_plus(5)),
            (9, 1, run_date_plus(7), run_date_plus(99)),
        ],
        "forced_periods": [
            (2, RUN_DATE, run_date_plus(5), "new", 1),
            *[(2, run_date_plus(-7), run_date_plus(19), "refreshed", 2)] * 2,
        ],
        "delayed_periods": [
            (2, RUN_DATE, run_date_plus(19), "delayed", 2),
            (2, RUN_DATE, run_date_plus(19), "unused", 3),
        ],
    }
    calendars = SuppliedCalendars(
        **{
            name: create_df(spark, SUPPLIED_CALENDARS[name], *rows)
            for name, rows in calendar_rows.items()
        }
    )
    run = weekly.weekly_run(spark, *shop.folders(), RUN_DATE, calendars=calendars)

    # The outdate is early enough that the seasonal plan ends on it instead of moving to FAB timing.
    assert bag(
        weekly.summarize_week(run), "merch_type", "end_dt", "allowed_markdn_periods"
    ) == bag(
        [
            ("FAB", run_date_plus(19), "delayed"),
            ("SEA", run_date_plus(5), "new"),
            (None, run_date_plus(19), "refreshed"),
        ]
    )


def test_rejects_calendars_with_invalid_schema_or_conflicting_rows(spark):
    with pytest.raises(SchemaError, match="outdates.run_date is missing"):
        SuppliedCalendars(outdates=spark.range(0))
    rows = [(1, RUN_DATE, RUN_DATE, periods, 1) for periods in ("1", None)]
    conflicting_periods = create_df(spark, SUPPLIED_CALENDARS["forced_periods"], *rows)
    with pytest.raises(Exception, match="supplied periods differ"):
        SuppliedCalendars(forced_periods=conflicting_periods).fixed_periods().collect()


def test_mark_sent_does_not_rewrite_settled_member_partition(spark, shop):
    shop.tables["plan_members"] = [
        ("A", 1, 1, 1, 1, 1, 1, status, 1, False) for status in "NSC"
    ]
    run = shop.run(spark)
    upkeep.move_plans(run)
    partitions = run.state.current().parts("members")
    (settled_folder,) = (
        folder
        for partition, folder in partitions.items()
        if partition.startswith("settled")
    )
    for exported in (True, False):
        upkeep.mark_sent(run)
        assert settled_folder in run.state.current().parts("members").values()
        statuses = bag(
            upkeep.read_with_export_flag(run.state.current(), "members"),
            "status",
            "exported",
        )
        assert statuses == bag([("S", exported), ("S", False), ("C", False)])


def test_repair_relinks_truncated_names_and_quarantines_duplicates_and_orphans_once(
    spark, shop
):
    truncated_name = "N" * 100
    shop.tables["plan_headers"] = [
        {"mdo_plan_nm": name, "status": status, "archived": name == "old"}
        for name, status in [
            (truncated_name, "S"),
            (truncated_name, "S"),
            (truncated_name, "N"),
            ("old", "C"),
        ]
    ]
    plan_names = [
        truncated_name,
        truncated_name + "a",
        truncated_name + "b",
        "old",
        "old",
        None,
    ]
    shop.tables["plan_members"] = [
        (name, 1, 1, 1, 1, 1, 1, "S", 1, False) for name in plan_names
    ]
    run = shop.run(spark)
    assert bag(upkeep.repair_plan_state(run)) == bag(
        [
            ("plan_headers", truncated_name, 2, 0, 1, 0),
            ("plan_members", truncated_name, 1, 0, 2, 2),
            ("plan_members", "old", 0, 2, 0, 0),
            ("plan_members", None, 0, 1, 0, 0),
        ]
    )
    assert bag(upkeep.repair_plan_state(run), "kept_cnt", "repeat_cnt") == bag(
        [(2, 0), (1, 0)]
    )
    assert values(run.state.read("members"), "mdo_plan_nm") == [truncated_name]
    assert bag(run.state.read("header_quarantine"), "status", "reason") == bag(
        [("S", "repeat")]
    )
    assert (
        values(run.state.read("member_quarantine"), "reason")
        == ["orphan"] * 3 + ["repeat"] * 2
    )


def test_missing_rules_are_reported_and_raise_an_alert(spark, shop):
    shop.setup["parameter_rule"].pop(0)
    shop.setup["override_rule"] = [{"dept": 2}]
    run = shop.run(spark)
    audit.audit_missing_parameters(run)
    audit.audit_missing_overrides(run)
    assert bag(run.outputs.read("missing_parameter_report")) == bag(
        [("SL", 2, 1, 1, None)]
    )
    assert bag(run.outputs.read("alerts"), "alert_code", "dept") == bag([(24, 1)])


def test_invalid_settings_fail_jobs_before_any_write(spark, shop):
    shop.setup["setting"].pop()
    with pytest.raises(SettingsError):
        weekly.weekly_run(spark, *shop.folders(), RUN_DATE)
    with pytest.raises(SettingsError):
        planning.plan_week(shop.run(spark))
    assert [path.name for path in shop.folder.iterdir()] == ["input"]


@pytest.mark.parametrize(
    "name",
    "create_plans create_plans_for_slice create_slices_side_by_side weekly_run weekly_run_restart "
    "weekly_catch_up".split(),
)
def test_missing_setting_fails_dry_run(spark, shop, name, monkeypatch):
    shop.setup["setting"].pop()
    monkeypatch.setattr(
        context, "scratch_folder", lambda *_: str(shop.folder / "dry run")
    )
    with pytest.raises(SettingsError, match="has 0 records"):
        get_all_queries()[name](spark, shop.folders()[0])
    assert [path.name for path in shop.folder.iterdir()] == ["input"]


def test_schema_mismatch_fails_run_before_any_write(spark, shop):
    folders = shop.folders()
    path = f"{folders[0]}/store_master.parquet"
    stores = pq.read_table(path).drop_columns(["loc_type", "attributes"])
    pq.write_table(
        stores.append_column("attributes", pa.array([{"clearance_store": 1}] * 3)), path
    )
    expected_error = (
        "loc_type is missing; store_master.attributes.clearance_store is bigint"
    )
    with pytest.raises(SchemaError, match=expected_error):
        weekly.weekly_run(spark, *folders, RUN_DATE)
    assert [path.name for path in shop.folder.iterdir()] == ["input"]


def test_reloading_snapshot_date_overwrites_only_that_partition(spark, shop):
    shop.add_stock(1, (1, 1), [RUN_DATE]).add_stock(1, (2,), [RUN_DATE], "CLEARANCE")
    shop.add_stock(1, (1, None), [run_date_plus(-7)]).add_stock(
        1, (2,), [run_date_plus(-7)], "active"
    )
    run = shop.run(spark)

    def read_ingest_outputs():
        return (
            bag(run.outputs.read(ingest.CLEAN_SNAPSHOTS), "snapshot_dt", "loc"),
            values(run.outputs.read(ingest.SNAPSHOT_QUARANTINE), "verdict"),
        )

    ingest.load_snapshots(run)
    assert read_ingest_outputs() == (
        bag([(run_date_plus(-7), 1), (RUN_DATE, 1)]),
        ["bad_status", "conflict", "conflict", "null_key", "repeat", "repeat"],
    )
    assert set(run.outputs.current().parts(ingest.CLEAN_SNAPSHOTS)) == {
        "2001-05-28",
        "2001-06-04",
    }

    shop.tables["geo_prod"] = []
    ingest.load_snapshots(
        shop.add_stock(1, (3,), [run_date_plus(-7), RUN_DATE]).run(spark), [RUN_DATE]
    )
    assert read_ingest_outputs() == (
        bag([(run_date_plus(-7), 1), (RUN_DATE, 3)]),
        ["bad_status", "null_key"],
    )

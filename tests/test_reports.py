"""Tests for the reports on stored plans and stock, using hand-calculated expected results."""

from decimal import Decimal

from redtag.operators import families, integrity, snapshots, stock_reports
from tests.support import RUN_DATE, bag, run_date_plus, create_df, table

PRODUCT_STORES_SCHEMA = "style long, colour long, store long"


def test_foreign_keys_must_reference_master_rows_of_correct_type(spark):
    rows_by_table = {
        "item_master": [(1, "STYLE", 1), (11, "SKU", 1), (12, "SKU", 2)],
        "store_master": [(5, "S")],
        "geo_prod": [{"style": 11, "loc": 5}, {"style": 11, "loc": 1}, {"style": 1}],
        "item_udas": [(1,), (11,), (5,)],
        "price_changes": [{"sku": 1, "store": 6}, {"sku": 3}],
        "supply_lines": [{"sku": 1}, {"sku": 11}],
        "plan_members": [{"style": 2, "store": 7, "archived": True}],
    }
    assert bag(
        integrity.unknown_ids(lambda name: table(spark, name, *rows_by_table[name]))
    ) == bag(
        [
            ("item_master", "style", 2, 1),
            ("geo_prod", "style", 11, 2),
            ("geo_prod", "loc", 1, 1),
            ("item_udas", "item", 5, 1),
            ("price_changes", "sku", 3, 1),
            ("price_changes", "store", 6, 1),
            ("supply_lines", "sku", 1, 1),
            ("plan_members", "style", 2, 1),
            ("plan_members", "store", 7, 1),
        ]
    )


def test_plan_integrity_check_detects_every_violation_type(spark):
    headers_df = create_df(
        spark,
        "mdo_plan_nm string, status string, start_dt date, end_dt date",
        ("sound", "S", RUN_DATE, run_date_plus(1)),
        ("empty", "S", RUN_DATE, RUN_DATE),
        ("twice", "S", RUN_DATE, run_date_plus(1)),
        ("twice", "C", RUN_DATE, None),
    )
    members_df = create_df(
        spark,
        """mdo_plan_nm string, status string, store long, cluster_group_id int,
           geo_id long, prod_id long""",
        ("sound", "S", 1, 1),
        ("twice", "S", 1, 1),
        ("twice", None, 1, 2),
        ("twice", "C", None, 1),
        ("orphan", "S", 1, 1),
        (None, "S", 1, 1),
    )
    cluster_groups_df = create_df(spark, "store long, cluster_group_id int", (1, 1))
    assert bag(
        integrity.check_plan_state_integrity(headers_df, members_df, cluster_groups_df)
    ) == bag(
        [
            ("empty", "no_members", 1),
            ("empty", "bad_dates", 1),
            ("twice", "several_headers", 2),
            ("twice", "bad_dates", 1),
            ("twice", "repeated_members", 2),
            ("twice", "open_in_complete", 1),
            ("twice", "outside_cluster_group", 2),
            ("orphan", "no_header", 1),
            (None, "no_header", 1),
        ]
    )


def test_geo_prod_is_double_planned_only_when_in_two_running_plans(spark):
    headers_df = create_df(
        spark,
        "mdo_plan_nm string, status string, action_cd int, end_dt date",
        *((name, "S", 1, RUN_DATE) for name in "AB"),
        ("ended", "S", 1, run_date_plus(-1)),
        ("withdrawn", "S", 4, RUN_DATE),
    )
    member_rows = [
        ("B", 1, 1),
        ("A", 1, 1),
        ("A", 1, 1),
        ("A", 2, 1),
        ("A", 2, 1),
        ("B", 2, 4),
    ]
    member_rows += [
        ("ended", 2, 1),
        ("withdrawn", 2, 1),
        ("A", None, 1),
        ("B", None, 1),
    ]
    members_df = create_df(
        spark,
        "mdo_plan_nm string, geo_id long, action_cd int, prod_id long",
        *((*row, 1) for row in member_rows),
    )
    double_planned_df = integrity.find_double_planned_geo_prods(
        integrity.filter_running_members(members_df, headers_df, RUN_DATE)
    )
    assert bag(double_planned_df) == bag([(1, 1, 2, ["A", "B"])])


def test_holds_are_stale_only_if_product_store_has_no_current_hold(spark):
    store_end_dates = [
        (1, run_date_plus(-9)),
        (1, run_date_plus(-1)),
        (2, run_date_plus(-1)),
        (2, RUN_DATE),
        (3, None),
        (None, run_date_plus(-1)),
    ]
    holds_df = create_df(
        spark,
        f"{PRODUCT_STORES_SCHEMA}, end_dt date",
        *((1, 1, *row) for row in store_end_dates),
    )
    active_members_df = create_df(
        spark, PRODUCT_STORES_SCHEMA, (1, 1, 1), (1, 1, 1), (1, 1, 2)
    )
    assert bag(
        integrity.find_stale_holds(holds_df, active_members_df, RUN_DATE)
    ) == bag([(1, 1, 1, 2, run_date_plus(-1), 2), (1, 1, 3, 1, None, 0)])


def test_coverage_rolls_up_hierarchy_and_keeps_unmatched_styles(spark):
    stock_rows = [
        (1, 1, "ACTIVE", 30, 40),
        (1, 1, "CLEARANCE", 10, 40),
        (1, 2, "INACTIVE", 1, 40),
    ]
    stock_rows += [(2, 1, "ACTIVE", 10, 40), (3, 1, "ACTIVE", 5, 0)]
    snapshot_df = create_df(
        spark,
        f"{PRODUCT_STORES_SCHEMA}, status string, unit_retail decimal(12,4), original_retail decimal(12,4)",
        *(
            (style, 1, store, status, *map(Decimal, prices))
            for style, store, status, *prices in stock_rows
        ),
    )
    rollup_df = stock_reports.build_plan_coverage_rollup(
        snapshot_df,
        create_df(spark, PRODUCT_STORES_SCHEMA, (2, 1, 1), (2, 1, 1), (1, 1, 2)),
        create_df(
            spark, "style long, dept int, class int", (1, 7, 1), (2, 7, 2), (3, 7, 9)
        ),
        create_df(
            spark,
            "chain_id int, group_no int, dept int, class int",
            (5, 6, 7, 1),
            (5, 6, 7, 2),
        ),
    )
    assert bag(rollup_df) == bag(
        [
            (0, None, None, None, None, 3, 1, 1, 0.5),
            (1, 5, None, None, None, 2, 1, 1, 0.5),
            (2, 5, 6, None, None, 2, 1, 1, 0.5),
            (3, 5, 6, 7, None, 2, 1, 1, 0.5),
            (4, 5, 6, 7, 1, 1, 1, 0, 0.25),
            (4, 5, 6, 7, 2, 1, 0, 1, 0.75),
            *((level, None, None, None, None, 1, 0, 0, None) for level in (1, 2, 3, 4)),
        ]
    )


def test_status_interval_ends_on_status_change_or_missing_week(spark):
    observations = [
        (-35, "ACTIVE"),
        (-28, "ACTIVE"),
        (-28, None),
        (-14, "ACTIVE"),
        (-7, "ACTIVE"),
    ]
    observations += [
        (-7, "CLEARANCE"),
        (0, "active"),
        (7, None),
        (-33, "ACTIVE"),
        (-12_000, "CLEARANCE"),
    ]
    snapshots_df = create_df(
        spark,
        "snapshot_dt date, status string, geo_id long, prod_id long",
        *((run_date_plus(offset), status, 1, 1) for offset, status in observations),
        (RUN_DATE, "ACTIVE", 1, None),
    )
    assert bag(snapshots.status_history(snapshots_df).drop("geo_id", "prod_id")) == bag(
        [
            (run_date_plus(-12_000), run_date_plus(-12_000), "CLEARANCE", 1),
            (run_date_plus(-35), run_date_plus(-28), "ACTIVE", 2),
            (run_date_plus(-33), run_date_plus(-33), "ACTIVE", 1),
            (run_date_plus(-14), run_date_plus(-14), "ACTIVE", 1),
            (run_date_plus(-7), run_date_plus(-7), "CLEARANCE", 1),
            (RUN_DATE, run_date_plus(7), "OTHER", 2),
        ]
    )


def test_blocked_flag_propagates_to_all_pack_linked_styles(spark):
    pack_styles_df = create_df(
        spark, "pack_no long, style long", (1, 3), (1, 2), (2, 2), (2, 4), (3, 5)
    )
    linked_df = families.find_pack_linked_styles(
        pack_styles_df, create_df(spark, "style long", (4,), (9,))
    )
    assert bag(linked_df) == bag(
        [(2, 2, 3, True), (3, 2, 3, True), (4, 2, 3, True), (5, 5, 1, False)]
    )

from decimal import Decimal

from redtag.operators import holds, moves, retention, updates, withdrawal
from tests.support import (
    RUN_DATE,
    bag,
    collect_by_key,
    run_date_plus,
    fiscal_weeks,
    create_df,
    table,
    values,
)

HEADERS_SCHEMA = (
    "mdo_plan_nm string, status string, action_cd int, end_dt date, update_dt date"
)
HOLDS_SCHEMA = (
    "geo_id long, prod_id long, style long, colour long, store long, end_dt date"
)


def make_members_df(spark, *rows):
    """Build store 1 plan members from (name, style, status, action), using style as prod_id."""
    member_rows = (
        (name, 1, style, style, 1, 1, action, status)
        for name, style, status, action in rows
    )
    return table(spark, "plan_members", *member_rows).drop("archived")


def make_holds_df(spark, *styles):
    return create_df(
        spark,
        HOLDS_SCHEMA,
        *((1, style, style, 1, 1, run_date_plus(-99)) for style in styles)
    )


def make_statuses_df(spark, statuses):
    rows = ((1, style, status) for style, status in statuses.items())
    return create_df(spark, "geo_id long, prod_id long, status string", *rows)


def withdrawn(df, *columns):
    return bag(df.filter("action_cd = 4 AND status = 'N'"), *columns)


def test_plans_are_completed_archived_and_deleted_at_retention_boundaries(spark):
    end_dates = {
        "today": RUN_DATE,
        "over": run_date_plus(-1),
        "30": run_date_plus(-30),
        "31": run_date_plus(-31),
        "45": run_date_plus(-45),
        "?": None,
    }
    headers_df = retention.complete_plans(
        create_df(
            spark,
            HEADERS_SCHEMA,
            *((name, "S", 1, end) for name, end in end_dates.items())
        ),
        RUN_DATE,
    )
    archive_df = create_df(
        spark,
        HEADERS_SCHEMA,
        ("old 44", "C", 1, run_date_plus(-44)),
        ("today", "C", 1, run_date_plus(-45)),
    )
    retention_actions_df = retention.get_retention_actions(
        headers_df, archive_df, RUN_DATE, 30, 45
    )
    members_df = retention.route_members(
        make_members_df(
            spark,
            *((name, 1, "S", 1) for name in [*end_dates, None]),
            ("31", 1, None, 1)
        ),
        make_members_df(spark, ("old 44", 1, "S", 1), ("today", 1, "C", 1)).drop(
            "cluster_group_id"
        ),
        retention_actions_df,
    )
    assert bag(members_df, "mdo_plan_nm", "place", "status") == bag(
        [
            ("today", "live", "S"),
            ("today", "erased", "C"),
            ("over", "live", "C"),
            ("30", "live", "C"),
            ("31", "archived", "C"),
            ("31", "archived", None),
            ("45", "erased", "C"),
            ("?", "live", "S"),
            (None, "live", "S"),
            ("old 44", "archived", "S"),
        ]
    )


def test_status_regressions_detect_any_drop_in_total_score(spark):
    statuses_by_product = {
        1: (["CLEARANCE"], ["ACTIVE"]),
        2: (["ACTIVE"], []),
        3: (["ACTIVE"], ["CLEARANCE"]),
        4: ([], ["ACTIVE"]),
        5: (["ACTIVE", "ACTIVE"], ["ACTIVE"]),
        6: (["INACTIVE"], []),
        None: (["CLEARANCE"], ["CLEARANCE "]),
    }
    rows = [
        {"prod_id": prod_id, "snapshot_dt": snapshot_dt, "status": status}
        for prod_id, weekly_statuses in statuses_by_product.items()
        for snapshot_dt, statuses in zip(
            (run_date_plus(-7), RUN_DATE, run_date_plus(-14)),
            (*weekly_statuses, ["CLEARANCE"]),
        )
        for status in statuses
    ]
    snapshots_df = table(spark, "geo_prod", *rows).withColumnRenamed("loc", "store")
    actual = collect_by_key(
        holds.status_regressions(snapshots_df, RUN_DATE),
        "prod_id",
        "old_status",
        "new_status",
    )
    assert actual == {1: (2, 1), 2: (1, 0), 5: (2, 1), None: (2, 0)}


def test_sent_member_gets_one_hold_per_plan_end_date_unless_already_held(spark):
    members_df = make_members_df(
        spark,
        ("A", 1, "S", 4),
        ("B", 1, "S", 1),
        ("A", 2, "S", 1),
        ("A", 3, "N", 1),
        ("?", 4, "S", 1),
    )
    headers_df = create_df(
        spark,
        HEADERS_SCHEMA,
        *[("A", "S", 1, run_date_plus(9))] * 2,
        ("B", "S", 1, None)
    )
    regressions_df = make_holds_df(spark, 1, 1, 2, 3, 4)
    new_holds_df = holds.record_holds(
        make_holds_df(spark, 2), regressions_df, members_df, headers_df, RUN_DATE
    )
    assert bag(new_holds_df, "style", "end_dt", "update_dt") == bag(
        [(1, run_date_plus(9), RUN_DATE), (1, None, RUN_DATE)]
    )


def test_only_completed_archived_members_release_holds(spark):
    archive_df = make_members_df(
        spark, ("A", 1, "C", 1), ("A", 2, "S", 1), ("A", None, "C", 1)
    )
    remaining_df = holds.release_holds(
        make_holds_df(spark, 1, 2, 2, 3, None), archive_df
    )
    assert values(remaining_df, "style") == [2, 2, 3, None]


def test_hold_withdraws_all_matching_members_only_if_one_is_active(spark):
    headers_df = create_df(spark, HEADERS_SCHEMA, ("open", "S"), ("done", "C"))
    members_df = make_members_df(
        spark,
        ("open", 1, "S", 1),
        ("done", 1, "C", 1),
        ("open", 2, "S", 4),
        ("done", 2, "C", 1),
        ("open", 3, "S", 1),
    )
    result_df = withdrawal.withdraw_held_members(
        members_df, headers_df, make_holds_df(spark, 1, 1, 2)
    )
    assert withdrawn(result_df, "mdo_plan_nm", "style") == bag(
        [("open", 1), ("done", 1)]
    )
    assert result_df.count() == 5


def test_excluded_style_is_withdrawn_only_from_plans_with_another_active_style(spark):
    plan_styles = {
        "mixed": (1, 3),
        "alone": (1,),
        "inactive rest": (1, 4),
        "both excluded": (1, 2),
    }
    members_df = make_members_df(
        spark,
        *((name, style, "S", 1) for name in plan_styles for style in plan_styles[name])
    )
    headers_df = create_df(
        spark, HEADERS_SCHEMA, *((name, "S", 1) for name in plan_styles)
    )
    excluded_df = create_df(spark, "style long", (1,), (2,))
    snapshot_df = make_statuses_df(
        spark, {1: "ACTIVE", 2: "PENDING", 3: "ACTIVE", 4: "INACTIVE"}
    )
    result_df = withdrawal.withdraw_excluded_members(
        members_df, headers_df, excluded_df, snapshot_df
    )
    assert withdrawn(result_df, "mdo_plan_nm", "style") == bag(
        [("mixed", 1), ("both excluded", 1), ("both excluded", 2)]
    )
    obsolete_df = withdrawal.find_obsolete_plans(
        members_df, make_holds_df(spark), excluded_df, snapshot_df
    )
    assert bag(obsolete_df) == bag(
        [("alone", False, True), ("inactive rest", False, True)]
    )


def test_plan_emptied_by_holds_is_withdrawn_unless_closed(spark):
    members_df = make_members_df(
        spark,
        ("A", 1, "S", 4),
        ("A", 2, "S", None),
        ("B", 1, "S", 4),
        ("B", 2, "S", 1),
        ("C", 2, "S", 4),
    )
    obsolete_df = withdrawal.find_obsolete_plans(
        members_df,
        make_holds_df(spark, 1),
        create_df(spark, "style long"),
        make_statuses_df(spark, {}),
    )
    headers_df = create_df(
        spark,
        HEADERS_SCHEMA,
        ("A", "S", 1),
        ("A", "C", 1),
        ("A", "S", 4),
        ("B", "S", 1),
    )
    assert bag(obsolete_df) == bag([("A", True, False)])
    assert withdrawn(
        withdrawal.withdraw_plans(headers_df, obsolete_df), "mdo_plan_nm"
    ) == bag([("A",)])


def test_only_open_members_are_withdrawn_from_clearance_stores(spark):
    members_df = make_members_df(
        spark,
        ("A", 1, "S", 1),
        ("A", 2, "C", 1),
        ("A", 3, "S", 4),
        ("A", 4, None, 1),
    )
    result_df = withdrawal.withdraw_clearance_members(
        members_df, create_df(spark, "store long", (1,))
    )
    assert withdrawn(result_df, "style") == bag([(1,)])


def test_move_to_fab_clones_plans_once_and_drops_emptied_plans(spark):
    policy = {
        "inv_pool_geo_lvl": 2,
        "max_disc_pct_for_next_markdn": Decimal(5),
        "source": "RMS",
    }
    plan_names = ("1-SEA", "2-SEA", "3-SEA", "3-FAB", "SEASIDE-PSEA", "4-SEA")
    headers_df = table(
        spark, "plan_headers", *({"mdo_plan_nm": name} | policy for name in plan_names)
    )
    plan_styles = [
        ("1-SEA", 1),
        ("2-SEA", 1),
        ("2-SEA", 2),
        ("3-SEA", 1),
        ("SEASIDE-PSEA", 1),
    ]
    members_df = make_members_df(
        spark, *((name, style, "S", 1) for name, style in plan_styles)
    )
    to_move_df = moves.find_members_to_move(
        members_df, create_df(spark, "style long, colour long", (1, 1), (1, 1))
    )
    reassigned_df = moves.reassign_members_to_fab(members_df, to_move_df)
    result_df = moves.drop_emptied_plans(
        moves.clone_plans_as_fab(headers_df, to_move_df), to_move_df, reassigned_df
    )
    assert values(reassigned_df, "mdo_plan_nm") == [
        "1-FAB",
        "2-FAB",
        "2-SEA",
        "3-FAB",
        "FABSIDE-PFAB",
    ]
    assert collect_by_key(result_df, "mdo_plan_nm", *policy) == {
        **dict.fromkeys(("2-SEA", "3-FAB", "4-SEA"), (2, 5, "RMS")),
        **dict.fromkeys(("1-FAB", "2-FAB", "FABSIDE-PFAB"), (None, None, "RMS_FAB")),
    }


def test_plans_with_outdated_periods_are_resent_with_running_members(spark):
    def make_header(name, periods, **overrides):
        dates = {
            "start_dt": RUN_DATE,
            "end_dt": run_date_plus(19),
            "group_no": 2,
            "force_markdn_week": 2,
        }
        state = {"mdo_plan_nm": name, "status": "S", "action_cd": 1}
        return dates | state | {"allowed_markdn_periods": periods} | overrides

    headers_df = table(
        spark,
        "plan_headers",
        make_header("outdated", "020"),
        make_header("outdated", "9", status="C"),
        make_header("current", "121"),
        make_header("blank", None),
        make_header("ended", "9", end_dt=RUN_DATE),
        make_header("unforced", "9", force_markdn_week=None),
    )
    members_df = make_members_df(
        spark,
        ("outdated", 1, "S", 1),
        ("outdated", 2, "S", 4),
        ("current", 3, "S", 1),
    )
    changed_df = updates.changed_periods(
        headers_df, table(spark, "fiscal_weeks", *fiscal_weeks()), RUN_DATE
    )
    resent_predicate = "status = 'N' AND action_cd = 6"
    resent_headers_df = updates.resend_headers(headers_df, changed_df).filter(
        resent_predicate
    )
    assert bag(resent_headers_df, "mdo_plan_nm", "allowed_markdn_periods") == {
        ("outdated", "121"): 2
    }
    assert values(
        updates.resend_members(members_df, changed_df).filter(resent_predicate), "style"
    ) == [1]

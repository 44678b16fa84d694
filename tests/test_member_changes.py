"""Tests for how jobs persist member changes: by rewriting affected buckets or in a change log."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redtag.config import PlannerConfig
from redtag.operators import changes
from redtag.plans import members, upkeep, weekly
from redtag.plans.run import MEMBER_LOG
from tests.shop import RetailScenario
from tests.support import RUN_DATE, bag, run_date_plus, create_df, table

QUEUE_SCHEMA = "style long, colour long, merch_type string, season_code string"


def member(name, style, status="S", action=1):
    return (name, 1, style, style, 1, 1, action, status, 1)


@pytest.fixture
def shop(tmp_path):
    """Build a scenario with a held member and plans to complete, archive, move and refresh."""
    scenario = RetailScenario(tmp_path)
    sent_fields = {"status": "S", "action_cd": 1, "archived": False}
    forced_markdown_fields = {
        "group_no": 2,
        "start_dt": RUN_DATE,
        "force_markdn_week": 2,
        "allowed_markdn_periods": "9",
    }
    end_dates = {
        "ended": run_date_plus(-1),
        "old": run_date_plus(-35),
        "A-SEA": run_date_plus(19),
        "quiet": run_date_plus(19),
    }
    scenario.tables["plan_headers"] = [
        {"mdo_plan_nm": name, "end_dt": end}
        | sent_fields
        | (forced_markdown_fields if name == "A-SEA" else {})
        for name, end in end_dates.items()
    ]
    rows = [*[member("ended", 1)] * 2, member("ended", 1, "C"), member("old", None)]
    rows += [
        member("A-SEA", 2),
        member("quiet", 3),
        member("quiet", 3, "N", 4),
        member("quiet", 4),
    ]
    scenario.tables["plan_members"] = [(*row, False) for row in rows]
    scenario.tables["plan_marks"] = [
        ("HOLD", 1, 3, 3, 1, 1),
        ("MOVE", None, None, 2, 1),
    ]
    return scenario


def test_moving_one_product_rewrites_one_bucket_and_empty_queue_is_noop(spark, shop):
    shop.tables["plan_members"] = [
        (*member("A-SEA", n, "SN"[n > 90]), False) for n in range(99)
    ]
    shop.tables["plan_marks"] = []
    run = shop.run(spark, PlannerConfig(member_buckets=16))

    def move_and_get_partition_dirs(run, *styles):
        with run.state.publish("queue") as draft:
            draft.replace(
                "move_queue",
                create_df(spark, QUEUE_SCHEMA, *((style, 1) for style in styles)),
            )
        upkeep.move_plans(run)
        return [
            set(run.state.current().parts(name).values())
            for name in ("members", "headers")
        ]

    initial_dirs, header_dirs = move_and_get_partition_dirs(run)
    assert len(initial_dirs) == 17 and move_and_get_partition_dirs(run) == [
        initial_dirs,
        header_dirs,
    ]
    updated_dirs, _ = move_and_get_partition_dirs(run, 7)
    assert len(initial_dirs - updated_dirs) == len(updated_dirs - initial_dirs) == 1

    move_and_get_partition_dirs(shop.run(spark, PlannerConfig(member_buckets=2)), 8, 95)
    expected = [
        member(f"A-{'FAB' if n in (7, 8, 95) else 'SEA'}", n) for n in range(99)
    ]
    assert bag(run.state.read("members").replace("N", "S", "status")) == bag(expected)
    assert len(run.state.current().parts("members")) == 3


def test_excluding_one_style_rewrites_one_bucket_and_rerun_is_noop(spark, shop):
    shop.tables["plan_members"] = [
        (*member("quiet", n), False) for n in (7, *range(40))
    ]
    shop.add_stock(1, [1], [RUN_DATE])

    def withdraw_and_get_partition_dirs():
        run = shop.run(spark, PlannerConfig(member_buckets=4))
        upkeep.withdraw_excluded_members(run)
        return set(run.state.current().parts("members").values())

    initial_dirs = withdraw_and_get_partition_dirs()
    shop.tables["item_master"] = [(7, "STYLE", 7, None, 1, 1, 1, 1, "N", "Y")]
    updated_dirs = withdraw_and_get_partition_dirs()
    assert len(initial_dirs) == 4 and len(initial_dirs - updated_dirs) == 1
    assert withdraw_and_get_partition_dirs() == updated_dirs
    expected = [member("quiet", n) for n in range(40) if n != 7] + [
        member("quiet", 7, "N", 4)
    ] * 2
    assert bag(shop.run(spark).state.read("members")) == bag(expected)


def test_change_log_stores_only_deltas_and_reconstructs_members_before_or_after_any_job(
    spark, shop
):
    run = shop.run(spark)
    expected = bag(
        [
            ("maintain_plans", *member("ended", 1), -2),
            ("maintain_plans", *member("ended", 1, "C"), 2),
            ("maintain_plans", *member("old", None), -1),
            ("maintain_plans", *member("quiet", 3), -1),
            ("maintain_plans", *member("quiet", 3, "N", 4), 1),
            ("move_plans", *member("A-SEA", 2), -1),
            ("move_plans", *member("A-FAB", 2), 1),
            ("refresh_periods", *member("A-FAB", 2), -1),
            ("refresh_periods", *member("A-FAB", 2, "N", 6), 1),
        ]
    )
    assert bag(upkeep.log_member_changes(run)) == expected
    logged_version = run.state.current()
    assert (
        not logged_version.has("members")
        and logged_version.read("member_archive").count() == 1
    )
    assert bag(members.read_members_before(run, "maintain_plans")) == bag(
        run.inputs.members
    )
    assert member("A-FAB", 2) in bag(members.read_members_after(run, "move_plans"))

    upkeep.mark_sent(run)
    assert not run.state.current().parts(MEMBER_LOG)
    final_rows = [
        *[member("ended", 1, "C")] * 3,
        *[member("quiet", 3, "S", 4)] * 2,
        member("quiet", 4),
    ]
    assert bag(run.state.read("members")) == bag(
        [*final_rows, member("A-FAB", 2, "S", 6)]
    )
    assert bag(upkeep.log_member_changes(run)) == expected
    assert run.state.current().number == logged_version.number + 1


def test_weekly_run_produces_same_members_with_and_without_change_log(
    spark, shop, pool
):
    input_dir, state_dir, output_dir = (
        shop.add_style(9, "SP").add_stock(9, (1, 2), [RUN_DATE]).folders()
    )

    def run_and_collect_members(log_enabled):
        config = PlannerConfig(log_member_changes=log_enabled)
        run = weekly.weekly_run(
            spark,
            input_dir,
            f"{state_dir}{log_enabled}",
            f"{output_dir}{log_enabled}",
            RUN_DATE,
            config,
        )
        return bag(weekly.read_final_table(run, "members"))

    without_log, with_log = pool.map(run_and_collect_members, (False, True))
    assert without_log == with_log and without_log.total() == 9


_MEMBERS_STRATEGY = st.lists(
    st.builds(member, st.sampled_from(["A", None]), st.sampled_from([0, None]))
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(_MEMBERS_STRATEGY, _MEMBERS_STRATEGY, _MEMBERS_STRATEGY)
def test_deltas_from_multiple_jobs_replay_exactly_with_nulls_and_duplicates(
    spark, initial_rows, intermediate_rows, final_rows
):
    def to_members_df(rows):
        return table(spark, "plan_members", *rows).drop("archived")

    deltas = []
    for before, after in [
        (initial_rows, intermediate_rows),
        (intermediate_rows, final_rows),
    ]:
        counts = bag(after)
        counts.subtract(bag(before))
        deltas += [(*row, delta) for row, delta in counts.items() if delta]
    change_log_df = create_df(
        spark, to_members_df([]).schema.add("row_delta", "long"), *deltas
    )
    assert bag(changes.apply_deltas(to_members_df(initial_rows), change_log_df)) == bag(
        final_rows
    )

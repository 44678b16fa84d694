from datetime import date
from decimal import Decimal

from redtag.config import RunSettings
from redtag.operators import candidates, locations, markdowns, supply, timing
from tests.support import (
    RUN_DATE,
    bag,
    collect_by_key,
    run_date_plus,
    create_df,
    setup,
    table,
    values,
)

SKUS_SCHEMA = "item long, style long, colour long"
QUEUE_SCHEMA = "style long, colour long, merch_type string, season_code string"


def on(month_and_day):
    return month_and_day and date.fromisoformat(f"2001-{month_and_day}")


def test_receipt_dates_align_by_style_and_to_earliest_in_plan_group(spark):
    receipts_df = create_df(
        spark,
        """colour long, style long, first_received date, last_received date, mdo_uda int,
           mdo_value int, cluster_group_id int, merch_type string, season_code string, dept int""",
        (1, 1, run_date_plus(-90), run_date_plus(-50)),
        (2, 1, None, run_date_plus(-10)),
        (3, 1, run_date_plus(-70), run_date_plus(-60), 25, 7),
        (4, 2, run_date_plus(-80), run_date_plus(-20), 25, 7),
    )
    receipt_columns = ("first_received", "last_received")
    style_aligned_df = candidates.align_style_receipts(receipts_df)
    expected_ungrouped = {
        1: (run_date_plus(-90), run_date_plus(-10)),
        2: (run_date_plus(-90), run_date_plus(-10)),
    }
    assert collect_by_key(
        style_aligned_df, "colour", *receipt_columns
    ) == expected_ungrouped | {
        3: (run_date_plus(-70), run_date_plus(-60)),
        4: (run_date_plus(-80), run_date_plus(-20)),
    }
    group_aligned = collect_by_key(
        candidates.align_group_receipts(style_aligned_df), "colour", *receipt_columns
    )
    assert group_aligned == expected_ungrouped | dict.fromkeys(
        (3, 4), (run_date_plus(-80), run_date_plus(-60))
    )


def test_recent_markdowns_span_eight_days_and_style_id_expands_to_all_colours(spark):
    price_changes_df = table(
        spark,
        "price_changes",
        (1, "D", run_date_plus(-8), 1, 11, 1, "K"),
        (2, "D", run_date_plus(-7), 2, 11, 1, "5"),
        (3, "D", RUN_DATE, 3, 1, 1, "K"),
        (3, "D", RUN_DATE, 4, 12, 1, "K"),
        (4, "D", run_date_plus(1), 5, 11, 1, "K"),
        (5, "d", RUN_DATE, 6, 11, 1, "K"),
        (6, "D", RUN_DATE, 7, 11, 1, "1"),
        (7, "D", RUN_DATE, 8, 11, 99, "K"),
    )
    cluster_groups_df = create_df(spark, "store long, cluster_group_id int", (1, 1))
    skus_df = create_df(spark, SKUS_SCHEMA, (11, 1, 1), (12, 1, 2), (13, 1, None))
    recent_df = markdowns.get_recent_markdowns(
        markdowns.recent_markdown_lines(price_changes_df, cluster_groups_df, RUN_DATE),
        skus_df,
    )
    assert bag(recent_df, "price_change", "colour") == bag(
        [(2, 1), (3, 1), (3, 2), (3, None)]
    )


def test_price_change_counts_once_per_plan_across_dates_and_headers(spark):
    change_lines = [
        (1, run_date_plus(1)),
        (1, run_date_plus(2)),
        (2, run_date_plus(2)),
        (3, run_date_plus(15)),
        (4, run_date_plus(30)),
        (5, None),
    ]
    price_changes_df = table(
        spark,
        "price_changes",
        *(
            (change_id, "D", day, change_id, 11, 1, "K")
            for change_id, day in change_lines
        ),
    )
    headers_df = create_df(
        spark,
        "mdo_plan_nm string, start_dt date, end_dt date",
        ("A", RUN_DATE, run_date_plus(10)),
        ("A", RUN_DATE, run_date_plus(5)),
        ("A", run_date_plus(20), run_date_plus(30)),
        ("A", None, run_date_plus(99)),
    )
    members_df = table(spark, "plan_members", *[("A", 1, 1, 1, 1, 1, 1)] * 2)
    skus_df = create_df(spark, SKUS_SCHEMA, (11, 1, 1))
    counts_df = markdowns.count_markdowns_during_plans(
        price_changes_df, skus_df, members_df, headers_df
    )
    assert bag(counts_df) == bag(
        [("A", 1, 1, 1, 3, run_date_plus(1), run_date_plus(30))]
    )


def test_price_change_referencing_both_style_and_sku_counts_once(spark):
    # Each change has one line for style 1 and one for SKU 11. The plan's date range covers
    # both lines, only the style line, or only the SKU line.
    date_pairs = [
        (run_date_plus(1), run_date_plus(2)),
        (run_date_plus(3), run_date_plus(50)),
        (run_date_plus(50), run_date_plus(4)),
    ]
    change_lines = [
        (change_id, sku, day)
        for change_id, pair in enumerate(date_pairs)
        for sku, day in zip((1, 11), pair)
    ]
    price_changes_df = table(
        spark,
        "price_changes",
        *(
            (change_id, "D", day, 1, sku, 1, "K")
            for change_id, sku, day in change_lines
        ),
    )
    headers_df = create_df(
        spark,
        "mdo_plan_nm string, start_dt date, end_dt date",
        ("A", RUN_DATE, run_date_plus(10)),
    )
    members_df = table(
        spark, "plan_members", *(("A", 1, 1, 1, colour, 1, 1) for colour in (1, 2, 3))
    )
    skus_df = create_df(spark, SKUS_SCHEMA, (11, 1, 1), (12, 1, 2))
    counts_df = markdowns.count_markdowns_during_plans(
        price_changes_df, skus_df, members_df, headers_df
    )
    actual = collect_by_key(counts_df, "colour", "change_cnt", "last_active_date")
    assert actual == {1: (3, run_date_plus(4)), 2: (2, run_date_plus(3))}


def test_stock_above_threshold_blocks_style_without_summing_across_packs(spark):
    loose_stock = [(1, "100"), (2, "50"), (2, "50.0001"), (5, "200"), (5, "-150")]
    pack_stock = [(1, "60"), (2, "60"), (3, "60"), (3, "60")]
    pack_skus = [(1, 31), (1, 32), (2, 31), (3, 41)]
    supply_lines_df = table(
        spark,
        "supply_lines",
        *(
            {"kind": "WH_STOCK", "style": style, "stock_on_hand": Decimal(qty)}
            for style, qty in loose_stock
        ),
        *(
            {"kind": "PACK_STOCK", "pack_no": pack_no, "stock_on_hand": Decimal(qty)}
            for pack_no, qty in pack_stock
        ),
        *(
            {"kind": "PACK_SKU", "pack_no": pack_no, "sku": sku}
            for pack_no, sku in pack_skus
        ),
    )
    stock_df = supply.style_stock(
        supply_lines_df, create_df(spark, SKUS_SCHEMA, (31, 3), (32, 3), (41, 4))
    )
    assert bag(supply.find_stock_blocked_styles(stock_df, 100)) == bag(
        [(2, Decimal("100.0001"), None), (4, 0, 120)]
    )


def test_supply_checks_use_only_first_and_last_due_week_of_each_order(spark):
    # Fields: merch_type, chain_id, pcms_mkdn; the order's cluster group, location, and first
    # and last due weeks; whether the checks should pass.
    cases = [
        ("FAB", 1, "N", None, 1, "06-25", "07-30", False),
        ("FAB", 1, "N", None, 1, "06-26", "07-30", True),
        ("FAB", 1, "N", None, 1, "05-01", "07-30", True),
        ("FAB", 1, "N", 1, 1, None, "05-28", False),
        ("FAB", 6, "N", None, 1, "06-12", None, True),
        ("FAB", 1, "N", 2, 1, "06-01", None, True),
        ("FAB", 1, "N", 77, 900, "06-01", None, False),
        ("FAB", 1, "Y", None, 1, "06-01", None, True),
        ("SEA", 1, "N", None, 1, "05-01", "12-30", False),
        ("SEA", 1, "N", None, 1, "05-01", "05-28", True),
        ("PSEA", 1, "N", None, 1, "06-01", None, True),
    ]
    matches_df = create_df(
        spark,
        """style long, merch_type string, chain_id int, pcms_mkdn string, cluster_group_id int,
           last_received date, sell_days int""",
        *((style, *case[:3], 1, on("04-30"), 28) for style, case in enumerate(cases)),
    )
    order_lines = [
        (
            "ON_ORDER",
            style,
            None,
            None,
            None,
            loc,
            group_id,
            on(first_due),
            on(last_due),
        )
        for style, (*_, group_id, loc, first_due, last_due, _) in enumerate(cases)
    ]
    orders_df = supply.aggregate_style_orders(
        table(spark, "supply_lines", *order_lines),
        create_df(spark, "loc long", (900,)),
        setup(spark, "cluster_group", (1,), (2,)),
    )
    with_supply_df = supply.with_supply(
        matches_df, supply.style_supply(orders_df, create_df(spark, "style long"))
    )
    actual = collect_by_key(
        supply.apply_supply_checks(with_supply_df, RunSettings(), 6), "style", "passes"
    )
    assert actual == {style: case[-1] for style, case in enumerate(cases)}


def test_plan_start_and_end_dates_for_each_merch_type(spark):
    # Inputs: merch_type, first_received, last_received, outdate, dur_days, pcms_mkdn.
    # Expected: start_date, due, move_to_fab, end_date.
    cases = [
        ("FAB", "03-01", "04-30", None, 70, "N", "05-28", True, "N", "08-06"),
        ("FAB", "03-01", "04-30", None, 210, "N", "05-28", True, "N", "11-26"),
        ("FAB", "03-01", "05-20", None, 70, "N", "06-17", False, "N", None),
        ("FAB", "03-01", "05-20", None, 70, "Y", "06-17", True, "N", "08-26"),
        ("FAB", "03-01", "04-30", None, None, "N", "05-28", True, "N", None),
        ("PSEA", "03-01", "04-30", "08-04", 70, "N", "05-26", True, "N", "08-04"),
        ("PSEA", "06-01", "06-01", "08-04", 70, "N", "06-01", True, "N", "08-04"),
        ("PSEA", None, "04-30", "08-04", 70, "N", None, False, "N", None),
        ("SEA", "03-01", "04-30", "10-06", 70, "N", "05-28", True, "Y", "08-06"),
        ("SEA", "03-01", "04-20", "08-04", 70, "N", "05-18", True, "N", "08-04"),
        ("SEA", "05-28", "05-30", "08-04", 70, "N", "05-28", True, "N", "08-04"),
        ("SEA", "05-26", "05-26", "08-04", 70, "N", None, False, "N", None),
        ("SEA", "03-01", "05-30", "08-04", 70, "N", None, False, "N", None),
        ("SEA", "03-01", "05-30", "08-04", 70, "Y", None, True, "Y", None),
    ]
    input_df = create_df(
        spark,
        """id int, merch_type string, first_received date, last_received date, outdate date,
           dur_days int, pcms_mkdn string, sell_days int""",
        *(
            (case_id, case[0], *map(on, case[1:4]), *case[4:6], 28)
            for case_id, case in enumerate(cases)
        ),
    )
    start_dates_df = timing.move_to_fab_flag(
        timing.plan_start_dates(input_df, RUN_DATE), RUN_DATE
    )
    result_df = timing.plan_end_dates(start_dates_df, RUN_DATE, 175)
    assert collect_by_key(
        result_df, "id", "start_date", "due", "move_to_fab", "end_date"
    ) == {
        case_id: (on(start), due, move_to_fab, on(end))
        for case_id, (*_, start, due, move_to_fab, end) in enumerate(cases)
    }


def test_overlapping_cluster_group_conflicts_resolve_by_best_rank_per_product(spark):
    cluster_groups_df = setup(
        spark, "cluster_group", (1, "", [1, None]), (2, "", [2, 3]), (3, "", [3, None])
    )
    ranks = {1: {2: 5, 3: 9}, 2: {2: 5, 3: 5}, 3: {1: 1, 2: 5, 3: 9}, 4: {1: 1, 3: 9}}
    ranks[5] = {2: 5, 3: None}
    due_df = create_df(
        spark,
        "style long, cluster_group_id int, rank int, colour long",
        *(
            (style, group_id, rank, 1)
            for style in ranks
            for group_id, rank in ranks[style].items()
        ),
    )
    flagged_df = timing.flag_cluster_conflicts(
        due_df, locations.find_overlapping_groups(cluster_groups_df)
    )
    removed_df = flagged_df.filter("NOT kept")
    assert bag(removed_df, "style", "cluster_group_id") == bag([(1, 3), (3, 2), (3, 3)])
    assert values(flagged_df.filter("NOT in_conflict"), "style") == [3, 4, 4]


def test_moving_products_are_deduplicated(spark):
    selected_df = create_df(
        spark,
        f"{QUEUE_SCHEMA}, move_to_fab string",
        *[(5, 1, "SEA", "SU", "Y")] * 2,
        (6, 1, "SEA", "FA", "N"),
        (7, 1, "SEA", "WI", "Y"),
    )
    assert values(timing.moving_products(selected_df), "style") == [5, 7]

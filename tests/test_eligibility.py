from datetime import datetime
from decimal import Decimal

from redtag.operators import eligibility, locations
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

PAIRS_SCHEMA = "geo_id long, prod_id long, style long, colour long, store long"
STORE_GROUPS_SCHEMA = "store long, cluster_group_id int"


def snapshot(spark, *rows):
    defaults = {
        "style": 1,
        "colour": 1,
        "loc": 1,
        "status": "ACTIVE",
        "insert_dt": run_date_plus(-1),
    }
    geo_prod_df = table(spark, "geo_prod", *(defaults | row for row in rows))
    return geo_prod_df.withColumnRenamed("loc", "store")


def test_plannable_styles_have_a_sku_and_are_not_replenished_or_excluded(spark):
    flags = {
        1: ("N", None),
        2: ("N", "N"),
        3: ("N", "Y"),
        4: ("n", None),
        5: (None, None),
    }
    flags[6] = ("N", None)
    styles = [
        {
            "item": style,
            "item_level": "STYLE",
            "style": style,
            "repl_ind": repl,
            "mdo_exclude": excluded,
        }
        for style, (repl, excluded) in flags.items()
    ]
    skus = [(100 + style, "SKU", style) for style in (1, 2, 3, 4, 5, 7)]
    items_df = table(spark, "item_master", *styles, *skus)
    assert values(eligibility.plannable_styles(items_df), "style") == [1, 2]


def test_store_filters_distinguish_null_attributes_from_null_clearance_flag(spark):
    flags = {1: "N", 2: None, 3: "", 4: "Y", 5: "n"}
    stores = [
        {"store": store, "attributes": {"clearance_store": flag}}
        for store, flag in flags.items()
    ]
    store_master_df = table(spark, "store_master", *stores, {"store": 6})
    assert values(locations.regular_stores(store_master_df), "store") == [1, 2, 3]
    assert values(locations.filter_clearance_stores(store_master_df), "store") == [4]


def test_members_and_active_holds_exclude_pairs_with_null_safe_matching(spark):
    snapshot_df = snapshot(
        spark,
        *({"geo_id": geo_id} for geo_id in (1, 1, 2, 3, 4, None)),
        {"geo_id": 5, "insert_dt": RUN_DATE},
        {"geo_id": 6, "status": "active"},
        {"geo_id": 7, "status": "CLEARANCE"},
    )
    members_df = create_df(
        spark, PAIRS_SCHEMA, (2, None, 1, 1, 1), (None, None, 1, 1, 1), (9, 9, 9, 9, 9)
    )
    active_hold = (3, None, 1, 1, 1, RUN_DATE)
    expired_hold = (4, None, 1, 1, 1, run_date_plus(-1))
    holds_df = create_df(
        spark, f"{PAIRS_SCHEMA}, end_dt date", active_hold, expired_hold
    )
    pairs_df = eligibility.summarize_pairs(snapshot_df, members_df, holds_df, RUN_DATE)
    assert values(eligibility.filter_new_geo_prods(pairs_df), "geo_id") == [1, 4, 7]


def test_store_rollup_uses_all_rows_for_prices_and_on_sale_rows_for_receipts(spark):
    snapshot_df = snapshot(
        spark,
        {
            "geo_id": 1,
            "unit_retail": Decimal(5),
            "last_received": datetime(2001, 5, 1, 23, 59),
        },
        {
            "geo_id": 2,
            "unit_retail": Decimal(9),
            "status": None,
            "last_received": datetime.now(),
        },
        {"loc": 2, "status": "INACTIVE"},
    )
    empty_df = create_df(spark, f"{PAIRS_SCHEMA}, end_dt date")
    stock_df = eligibility.add_store_price_rollup(
        eligibility.summarize_pairs(snapshot_df, empty_df, empty_df, RUN_DATE)
    )
    assert bag(
        stock_df, "pair_cnt", "unit_retail", "original_retail", "last_received"
    ) == bag([(1, 9, 0, run_date_plus(-34))])


def test_kill_price_is_exact_and_uses_rules_with_complete_hierarchy_keys(spark):
    def make_rule(dept, rank, value_type, value, **keys):
        discount = {
            "final_disc_value_type": value_type,
            "final_disc_value": Decimal(value),
        }
        return (
            {"chain_id": 1, "group_no": 1, "dept": dept, "rank": rank} | discount | keys
        )

    overrides_df = setup(
        spark,
        "override_rule",
        make_rule(1, 10, 1, "75"),
        make_rule(1, 20, 2, "99"),
        make_rule(1, 1, 2, "99", chain_id=None),
        make_rule(2, None, 1, "75"),
        make_rule(2, None, None, "12"),
    )
    products_df = create_df(
        spark,
        """style long, colour long, dept int, class int, chain_id int, season_code string,
           mdo_uda int, mdo_value int""",
        (1, 1, 1, 1, 1, "SP"),
        (2, 1, 2, 1, 1, "SP"),
        (3, 1, 1, None, 1, "SP"),
    )
    prices = [(1, 1, "10"), (2, 1, "10.0001"), (3, 2, "12"), (4, 3, "0")]
    stock_df = create_df(
        spark,
        """store long, style long, colour long, unit_retail decimal(12,4),
           original_retail decimal(12,4)""",
        *(
            (store, style, 1, Decimal(price), Decimal(40))
            for store, style, price in prices
        ),
        (5, 1, 1, None, Decimal(40)),
    )
    classes_df = create_df(spark, "dept int, group_no int", (1, 1), (1, 1), (2, 1))
    discounts_df = eligibility.final_discounts(products_df, classes_df, overrides_df)
    at_kill_price_df = eligibility.kill_price_items(
        eligibility.with_kill_price(stock_df, discounts_df)
    )
    assert collect_by_key(at_kill_price_df, "store", "kill_price") == {1: 10.0, 3: 12.0}


def test_new_stores_count_as_members_but_are_excluded_from_receipt_dates(spark):
    stock_df = create_df(
        spark,
        """style long, colour long, store long, pair_cnt long, first_received date,
           last_received date, at_kill_price boolean""",
        (1, 1, 1, 2, run_date_plus(-90), run_date_plus(-50), False),
        (1, 1, 2, 1, run_date_plus(-99), run_date_plus(-1), False),
        (1, 1, 3, 1, run_date_plus(-99), run_date_plus(-1), True),
    )
    groups_df = create_df(
        spark, STORE_GROUPS_SCHEMA, (1, 1), (1, 2), (2, 1), (2, 3), (3, 1)
    )
    members_df = create_df(
        spark, "style long, colour long, cluster_group_id int", (1, 1, 2), (1, 1, 4)
    )
    receipts_df = eligibility.aggregate_receipt_dates(
        stock_df, groups_df, create_df(spark, "store long", (2,)), members_df
    )
    assert bag(receipts_df) == bag(
        [
            (1, 1, 1, run_date_plus(-90), run_date_plus(-50), False, 3),
            (1, 1, 2, run_date_plus(-90), run_date_plus(-50), True, 2),
        ]
    )


def test_late_store_is_assigned_to_open_plan_with_max_name(spark):
    eligible_df = create_df(
        spark, PAIRS_SCHEMA, (1, 1, 1, 1, 1), (2, 1, 1, 1, 2), (1, 2, 2, 1, 1)
    )
    members_df = create_df(
        spark,
        "mdo_plan_nm string, style long, colour long, cluster_group_id int",
        *((name, 1, 1, 1) for name in ("A", "B", "complete", "withdrawn", "orphan")),
        ("B", 1, 1, 2),
        ("C", 1, 1, 9),
        ("A", 2, 1, 1),
    )
    headers_df = create_df(
        spark,
        "mdo_plan_nm string, status string, action_cd int",
        *((name, "S", 1) for name in "ABC"),
        ("complete", "C", 1),
        ("withdrawn", "S", 4),
    )
    receipts_df = create_df(
        spark, "style long, colour long, planned boolean", (1, 1, True), (2, 1, False)
    )
    groups_df = create_df(spark, STORE_GROUPS_SCHEMA, (1, 1), (1, 2), (2, 3))
    candidates_df = eligibility.find_late_join_plans(
        eligible_df, receipts_df, members_df, headers_df, groups_df
    )
    assert bag(eligibility.late_members(candidates_df)) == bag(
        [("B", 1, 1, 1, 1, 1, 1, "N", 2)]
    )

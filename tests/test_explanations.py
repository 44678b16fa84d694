"""Tests for the weekly planning reports, using small scenarios that cover every outcome."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from redtag.config import PlannerConfig, SplitLimits
from redtag.keys import OVERRIDE_KEYS
from redtag.operators import audits, candidates, explanations
from redtag.queries import classification, creation, eligibility, rules, selection
from tests.shop import FAB_PLAN, RetailScenario
from tests.support import RUN_DATE, bag, collect_by_key, run_date_plus, create_df, setup

SMALL_SPLIT_LIMITS = SplitLimits(bucket_size=1, product_limit=9, member_limit=3)


def planning_shop(folder):
    """Build inputs where style n is in class n and each class covers a different planning case."""
    shop = RetailScenario(folder)
    base_class = shop.tables["merch_classes"][0]
    shop.tables["merch_classes"] = [
        (1, class_no, *base_class[2:]) for class_no in range(1, 13)
    ]
    shop.tables["store_master"].append((4, *shop.tables["store_master"][0][1:-1], 2))
    shop.setup["cluster_group"] += [
        {"cluster_group_id": n, "cluster_values": [2]} for n in (2, 3)
    ]
    stores_by_style = {1: (1, 2), 4: (1, 2), 5: (4,), 7: (1, 2, 3), 10: (4,)}
    for style in range(1, 13):
        shop.add_style(style, "SP" if style == 12 else "SL", class_no=style)
        shop.add_stock(style, stores_by_style.get(style, (1,)), [RUN_DATE])
    due_week = {
        "min_otb_eow_date": run_date_plus(-2),
        "max_otb_eow_date": run_date_plus(-2),
    }
    shop.tables["supply_lines"] = [
        {"kind": "WH_STOCK", "style": 3, "sku": 103, "stock_on_hand": Decimal(100)},
        {"kind": "PACK_SKU", "pack_no": 1, "sku": 102},
        {"kind": "PACK_STOCK", "pack_no": 1, "stock_on_hand": Decimal(260)},
        {"kind": "ON_ORDER", "style": 9} | due_week,
    ]
    base_rule = shop.setup["parameter_rule"][0]
    timing_rules = [
        base_rule | {"class": class_no} | changes
        for class_no, changes, _ in TIMING_RULE_CASES
    ]
    override_rules = [{"class": class_no, "rank": 1} for class_no in (1, 5, 7)]
    shop.setup = {"parameter_rule": []} | shop.setup
    shop.setup |= {"parameter_rule": timing_rules, "override_rule": override_rules}
    return shop.folders()[0]


# Each case is (class, changes to the base rule, expected verdict).
TIMING_RULE_CASES = [
    (1, {"rank": None}, "ok"),
    (3, {}, "ok"),
    (3, {"rank": None}, "shadowed"),
    (4, {"min_selling_week": 8}, "ok"),
    (5, {"cluster_group_id": 2, "rank": 1}, "ok"),
    (5, {}, "ok"),
    (6, {"plan_duration_week": 0}, "ok"),
    (7, {}, "ok"),
    (8, {}, "ok"),
    (9, {"rank": 1}, "ok"),
    (9, {"rank": 2, "min_selling_week": 1, "plan_duration_week": 8}, "shadowed"),
    (10, {"cluster_group_id": 2}, "ok"),
    (11, {"rank": None}, "ambiguous"),
    (11, {"rank": None, "dept": 1}, "ambiguous"),
    (12, {"season_code": "SP"}, "ok"),
    (12, {"season_code": "SP", "fiscal_month_outdate": 10}, "shadowed"),
    (99, {}, "unused"),
]


def eligibility_shop(folder):
    """Build inputs where style n, usually stocked in store 1, fails the nth eligibility check."""
    shop = RetailScenario(folder)
    for style in range(1, 10):
        shop.add_style(style, "SL", class_no=style)
        shop.add_stock(
            style,
            (9 if style == 4 else 1,),
            [RUN_DATE],
            "PENDING" if style == 1 else "ACTIVE",
        )
    shop.tables["geo_prod"][1] = (*shop.tables["geo_prod"][1][:-1], RUN_DATE)
    shop.tables["item_master"].remove((103, "SKU", 3, 1, 1, 3, 1, 1))
    active_plan = {"mdo_plan_nm": "A", "status": "S", "action_cd": 1, "archived": False}
    shop.tables["plan_headers"] = [active_plan]
    shop.tables["plan_members"] = [
        ("A", store, style, style, 1, store, 1, "S", 1, False)
        for style, store in ((5, 1), (8, 2))
    ]
    shop.tables["plan_marks"] = [("HOLD", 1, 6, 6, 1, 1, RUN_DATE)]
    rule_scope = {"chain_id": 1, "group_no": 2, "dept": 1, "class": 7}
    shop.setup["override_rule"].append(rule_scope | {"final_disc_value": Decimal(40)})
    return (
        shop.add_stock(9, (1, 2), [RUN_DATE])
        .add_stock(77, (1,), [RUN_DATE])
        .folders()[0]
    )


def classification_shop(folder):
    """Build inputs for one style, defining each SKU as (colour, [(attribute ID, value), ...])."""
    shop = RetailScenario(folder)
    skus = [
        (1, [(10, 1)]),
        (1, [(10, 2)]),
        (1, [(10, 2)]),
        (2, []),
        (3, [(10, 1), (10, 2)]),
        (None, [(10, 1)]),
        (4, [(10, 1), (25, 7)]),
        (5, [(10, 1), (30, 1)]),
    ]
    for item, (colour, attributes) in enumerate(skus, 100):
        shop.tables["item_master"].append((item, "SKU", 1, colour, 1, 1, 1, 1))
        shop.tables["item_udas"] += [
            (item, uda, "LOV", value) for uda, value in attributes
        ]
    shop.setup["code_detail"].append(
        {"code_type": "25", "code": "1", "code_desc": "MDO_GRP"}
    )
    shop.setup["uda_exclude"] = [
        {"uda_id": 30, "process_id": "MDPL", "exclude_ind": "Y"}
    ]
    return shop.folders()[0]


@pytest.fixture(scope="module")
def answer(spark, pool, tmp_path_factory):
    """Run all queries concurrently and return a function that fetches a query's result."""
    planning_input, eligibility_input, classification_input = (
        build(tmp_path_factory.mktemp("shop"))
        for build in (planning_shop, eligibility_shop, classification_shop)
    )
    calls = [
        partial(creation.create_plans, spark, planning_input),
        partial(
            creation.candidate_outcomes,
            spark,
            planning_input,
            config=PlannerConfig(split=SMALL_SPLIT_LIMITS),
        ),
        partial(creation.publish_members, spark, planning_input),
        partial(selection.plan_dates, spark, planning_input),
        partial(selection.upcoming_markdowns, spark, planning_input),
        partial(
            selection.stock_threshold_sweep,
            spark,
            planning_input,
            thresholds=(65, 100, 260),
        ),
        partial(rules.parameter_usage, spark, planning_input),
        partial(rules.cluster_group_parameter_gaps, spark, planning_input),
        partial(eligibility.eligibility_funnel, spark, eligibility_input),
        partial(classification.classification_funnel, spark, classification_input),
        partial(classification.season_disagreements, spark, classification_input),
    ]
    futures = {
        call.func: pool.submit(lambda run_query: run_query().toArrow(), call)
        for call in calls
    }
    return lambda query: spark.createDataFrame(futures[query].result())


def test_candidate_outcomes_report_first_failed_step(answer):
    assert bag(
        answer(creation.candidate_outcomes), "style", "cluster_group_id", "outcome"
    ) == bag(
        [
            (1, 1, "planned"),
            (2, 1, "no_parameter"),
            (3, 1, "supply"),
            (4, 1, "not_due"),
            (5, 2, "planned"),
            (5, 3, "conflict"),
            (6, 1, "no_end_week"),
            (7, 1, "oversize"),
            *((style, 1, "no_override") for style in (8, 9, 11, 12)),
            (10, 2, "no_override"),
            (10, 3, "no_parameter"),
        ]
    )


def test_plans_and_members_use_stored_stock_threshold(answer):
    members = answer(creation.publish_members)
    plans = answer(creation.create_plans)
    assert collect_by_key(plans, "class", "member_cnt") == {1: 2, 5: 1, 7: 3}
    assert bag(members, "style") == {(1,): 2, (5,): 1, (7,): 3}
    assert bag(members.groupBy("mdo_plan_nm").count()) == bag(
        plans, "mdo_plan_nm", "member_cnt"
    )


def test_plan_description_uses_class_or_plan_group(spark, answer):
    descriptions = collect_by_key(
        answer(creation.create_plans), "mdo_plan_nm", "mdo_plan_desc"
    )
    assert descriptions[FAB_PLAN] == "2 Apparel 1 Hosiery 1 Socks"
    plan_group_df = create_df(
        spark,
        """group_no int, group_name string, dept int, dept_name string, class int,
           class_name string, mdo_value int, mdo_value_desc string""",
        (2, None, 1, "Hosiery", 1, "Socks", 7, "Gifts"),
    )
    assert (
        plan_group_df.select(candidates.build_plan_description()).first()[0]
        == "2  1 Hosiery MLT 7 Gifts"
    )


def test_plan_dates_fall_back_to_next_rule_when_open_order_blocks_top_rule(answer):
    plan_dates = answer(selection.plan_dates).filter("style = 9")
    assert bag(plan_dates, "rank", "start_date", "end_date") == bag(
        [(2, run_date_plus(-28), run_date_plus(28))]
    )


def test_timing_rule_verdicts_match_planning_precedence(answer):
    verdicts = collect_by_key(answer(rules.parameter_usage), "setup_id", "verdict")
    assert verdicts == dict(enumerate(verdict for _, _, verdict in TIMING_RULE_CASES))


def test_override_rule_with_null_rank_is_never_selected(spark):
    common_keys = {"season_code": "SL", "chain_id": 1, "group_no": 1, "dept": 1}
    products = setup(
        spark, "override_rule", *(common_keys | {"class": n} for n in (1, 1, 2, 3))
    )
    class_ranks = [(1, 1), (1, 2), (2, 3), (2, 3), (3, None), (4, 4)]
    override_rules = setup(
        spark, "override_rule", *({"class": n, "rank": rank} for n, rank in class_ranks)
    )
    override_rules = override_rules.withColumn(
        "setup_id", F.expr("row_number() OVER (ORDER BY class, rank)")
    )
    usage = audits.summarise_rule_usage(
        products, override_rules, OVERRIDE_KEYS, F.col("rank").isNotNull()
    )
    assert bag(usage.drop("setup_id")) == bag(
        [
            (1, 2, 2, 0, "ok"),
            (2, 2, 0, 0, "shadowed"),
            *[(3, 1, 1, 1, "ambiguous")] * 2,
            (None, 1, 0, 0, "shadowed"),
            (4, 0, 0, 0, "unused"),
        ]
    )


def test_parameter_gaps_are_reported_per_cluster_group(answer):
    gaps = answer(rules.cluster_group_parameter_gaps)
    assert bag(gaps, "class", "cluster_group_id") == bag([(2, 1), (10, 3)])


def test_upcoming_markdowns_are_grouped_by_monday_of_due_week(answer):
    assert bag(answer(selection.upcoming_markdowns)) == bag(
        [(run_date_plus(21), 1, "FAB", 1, 2)]
    )


def test_stock_blocks_candidates_only_above_threshold(answer):
    assert bag(answer(selection.stock_threshold_sweep)) == bag(
        [(65, 1, 12, 1, 1, 2), (100, 1, 12, 0, 1, 1), (260, 1, 12, 0, 0, 0)]
    )


def test_split_limit_sweep_reports_split_and_oversize_plans(spark):
    numbered = create_df(
        spark,
        "base_name string, row_no long, pair_cnt long, style_cnt long, store_cnt long",
        ("small", 1, 2, 1, 2),
        ("wide", 1, 3, 1, 3),
        ("long", 1, 3, 2, 4),
        ("long", 2, 1, 2, 4),
    )
    sweep = explanations.sweep_split_limits(
        numbered, [SMALL_SPLIT_LIMITS, SplitLimits()]
    )
    assert bag(sweep) == bag(
        [
            (1, "small", "small", 1, 2, False),
            (1, "wide", None, 1, 3, True),
            (1, "long", "long_ 1", 1, 3, True),
            (1, "long", "long_ 2", 1, 1, False),
            (300, "small", "small", 1, 2, False),
            (300, "wide", "wide", 1, 3, False),
            (300, "long", "long", 2, 4, False),
        ]
    )


def test_detects_name_collisions_after_truncation_or_with_stored_plans(spark):
    truncated_name = "N" * 100
    plans = create_df(
        spark,
        "mdo_plan_nm string",
        *zip([truncated_name + "a", truncated_name + "b", "old", "new", "new"])
    )
    collisions = explanations.find_plan_name_collisions(
        plans, plans.filter("mdo_plan_nm = 'old'")
    )
    assert bag(collisions) == bag([(truncated_name, 2, 0), ("old", 1, 1)])


def test_eligibility_funnel_counts_pairs_by_first_failed_check(answer):
    failed_checks = (
        "status not_introduced style store member held kill_price late_join".split()
    )
    assert bag(answer(eligibility.eligibility_funnel)) == bag(
        [
            *((1, outcome, 1) for outcome in failed_checks),
            (1, "open", 2),
            (None, "style", 1),
        ]
    )


def test_classification_funnel_counts_skus_by_outcome(answer):
    single_sku_outcomes = (
        "classified no_season several_seasons no_colour unknown_group excluded".split()
    )
    funnel = collect_by_key(
        answer(classification.classification_funnel), "outcome", "sku_cnt"
    )
    assert funnel == dict.fromkeys(single_sku_outcomes, 1) | {"other_variant": 2}


def test_season_conflicts_report_both_classifications(answer):
    conflicts = answer(classification.season_disagreements)
    assert bag(conflicts) == bag([(1, 1, 2, 3, "FAB", "SL", "SEA", "SP")])

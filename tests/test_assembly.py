from pyspark.sql import functions as F

from redtag.config import SplitLimits
from redtag.operators import assembly, explanations
from tests.support import (
    RUN_DATE,
    bag,
    collect_by_key,
    run_date_plus,
    fiscal_weeks,
    create_df,
    setup,
    table,
)

PRODUCTS_SCHEMA = """style long, colour long, cluster_group_id int, mdo_uda int, mdo_value int,
              mdo_value_desc string, merch_type string, season_code string, chain_id int,
              group_no int, dept int, class int, mdo_plan_desc string, pcms_mkdn string,
              start_dt date, end_dt date, date_yy_mm string, pair_cnt long, mdo_plan_nm string"""
PRODUCT_DEFAULTS = {
    "cluster_group_id": 1,
    "merch_type": "SEA",
    "season_code": "SP",
    "chain_id": 1,
    "group_no": 2,
    "dept": 12,
    "class": 3,
    "pcms_mkdn": "N",
    "start_dt": RUN_DATE,
    "end_dt": run_date_plus(33),
    "date_yy_mm": "01071",
}


def products(spark, *rows):
    return create_df(spark, PRODUCTS_SCHEMA, *(PRODUCT_DEFAULTS | row for row in rows))


def test_plan_name_is_built_from_shared_product_attributes(spark):
    products_df = products(
        spark,
        {"style": 1},
        {"style": 2, "pcms_mkdn": "Y", "mdo_value": 7, "mdo_value_desc": "é" * 60},
        {"style": 3, "cluster_group_id": 2, "mdo_value": 7},
        {"style": 4, "end_dt": RUN_DATE},
    )
    group_names_df = create_df(
        spark, "cluster_group_id int, cluster_group_name string", (1, "NORTH "), (2,)
    )
    named_df = assembly.plan_names(
        products_df, group_names_df, F.lit("01062"), RUN_DATE
    )
    assert collect_by_key(named_df, "style", "base_name") == {
        1: "SP-12-3-CL-NORTH -SEA-01062-01071",
        2: f"SP-12-MLT-CL-NORTH -SEA-01062-01071-7-{'é' * 53}-P",
        3: "SP-12-MLT-CL--SEA-01062-01071-7-",
    }


def test_plan_is_split_at_product_or_member_limit(spark):
    # Each case is (product row number, plan product count, plan member count, expected name).
    cases = [
        (999, 999, 139_999, "P"),
        (300, 1_000, 1_000, "P_ 1"),
        (301, 1_000, 1_000, "P_ 2"),
        (301, 301, 140_000, "P_ 2"),
        (300, 300, 140_000, None),
        (3_000, 30_000, 30_000, "P_10"),
        (30_000, 30_000, 30_000, "P_10"),
    ]
    numbered_df = create_df(
        spark,
        "id int, base_name string, row_no long, style_cnt long, store_cnt long",
        *((i, "P", *case[:3]) for i, case in enumerate(cases)),
    )
    names = collect_by_key(
        assembly.split_oversize_plans(numbered_df, SplitLimits()), "id", "mdo_plan_nm"
    )
    assert names == {i: case[3] for i, case in enumerate(cases)}


def test_headers_use_top_ranked_override_and_its_periods(spark):
    plans_df = products(
        spark,
        {"mdo_plan_nm": "plain", "merch_type": "FAB"},
        {"mdo_plan_nm": "delayed", "pcms_mkdn": "Y"},
        {"mdo_plan_nm": "tied", "class": 4, "pcms_mkdn": "Y"},
        {"mdo_plan_nm": "unranked", "dept": 13},
        {"mdo_plan_nm": None},
    ).transform(assembly.plan_facts)
    overrides_df = setup(
        spark,
        "override_rule",
        *[{"dept": 12, "rank": 9, "allowed_markdn_periods": "111"}] * 2,
        {"class": 4, "rank": 1, "force_markdn_week": 2},
        {"class": 4, "rank": 1, "force_markdn_week": 40},
        {"rank": None},
    )
    best_overrides_df = assembly.select_best_overrides(plans_df, overrides_df)
    weeks_df = table(spark, "fiscal_weeks", *fiscal_weeks())
    headers_df = assembly.new_headers(
        plans_df,
        best_overrides_df,
        weeks_df,
        delay_weeks=2,
        fixed=None,
        run_date=RUN_DATE,
    )
    assert bag(
        headers_df, "mdo_plan_nm", "sell_through_type", "allowed_markdn_periods"
    ) == bag(
        [
            ("plain", 0, "111"),
            ("delayed", 1, "00101"),
            ("tied", 1, "12101"),
            ("tied", 1, "10101"),
        ]
    )


def test_truncated_name_collisions_are_merged_and_reported(spark):
    names = ["N" * 100 + "1", "N" * 100 + "2", "stored", "fresh"]
    overrides_df = create_df(spark, "mdo_plan_nm string", *zip(names * 2))
    planned_df = products(
        spark, *({"mdo_plan_nm": name} for name in [*names, "no policy", None])
    )
    published_df = assembly.get_products_with_override(planned_df, overrides_df)
    assert bag(published_df, "mdo_plan_nm") == bag(
        [("N" * 100,), ("stored",), ("fresh",)]
    )
    existing_plans_df = create_df(spark, "mdo_plan_nm string", ("stored",))
    assert bag(
        explanations.find_plan_name_collisions(overrides_df, existing_plans_df)
    ) == bag([("N" * 100, 2, 0), ("stored", 1, 1)])

from itertools import product

import pytest

from redtag.config import RunSettings
from redtag.errors import SettingsError
from redtag.operators import rules
from tests.support import (
    RUN_DATE,
    bag,
    collect_by_key,
    run_date_plus,
    create_df,
    setup,
    table,
)

SETTINGS = list(zip(rules.SETTING_FIELDS, (5, 3, 100, 1)))


def test_settings_are_read_from_setup_table(spark):
    settings_df = setup(spark, "setting", *SETTINGS, ("UNRELATED", None))
    assert rules.read_settings(settings_df) == RunSettings(5, 3, 100, 1)


@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        (SETTINGS[1:], "has 0 records"),
        ([SETTINGS[0], *SETTINGS], "has 2 records"),
        ([(SETTINGS[0][0], None), *SETTINGS[1:]], "has no value"),
    ],
)
def test_invalid_setting_raises_settings_error(spark, records, complaint):
    with pytest.raises(SettingsError, match=f"MDO_PLAN_ON_ORDER_WEEKS {complaint}"):
        rules.read_settings(setup(spark, "setting", *records))


def test_only_invalid_settings_fall_back_to_defaults(spark):
    settings_df = setup(spark, "setting", *SETTINGS[1:])
    assert rules.read_settings_with_defaults(settings_df) == RunSettings(4, 3, 100, 1)


def test_chain_name_must_resolve_to_exactly_one_id(spark):
    chains = [(6, "Outlet"), (6, "Outlet"), (1, "Twin"), (2, "Twin")]
    classes_df = table(
        spark, "merch_classes", *({"chain_id": i, "chain_name": n} for i, n in chains)
    )
    assert rules.get_chain_id_by_name(classes_df, "Outlet") == 6
    for name in ("Twin", "Nobody"):
        with pytest.raises(SettingsError):
            rules.get_chain_id_by_name(classes_df, name)


def test_active_rules_inherit_durations_from_all_rules_with_same_keys(spark):
    rules_df = create_df(
        spark,
        """season_code string, dept int, rank int, outdate date, min_selling_week int,
           plan_duration_week int, chain_id int, group_no int, cluster_group_id int, class int,
           mdo_uda int, mdo_value int""",
        ("SL", None, 1, None, 1),
        ("SL", None, 2, run_date_plus(-9), 2),
        ("SP", None, 5, run_date_plus(30), 3),
        ("SP", None, 5, run_date_plus(60), 3),
        ("SP", 0, 7, RUN_DATE, 4),
        ("SP", 1, 5, None, 5),
        (None, None, 1, run_date_plus(30), 6),
    )
    active_df = rules.active_parameters(rules_df, RUN_DATE)
    assert bag(
        active_df, "season_code", "dept", "rank", "outdate", "min_selling_week"
    ) == bag(
        [
            ("SL", None, 1, None, 1),
            ("SL", None, 2, run_date_plus(-9), 2),
            ("SP", None, 5, run_date_plus(30), 3),
            ("SP", None, 5, run_date_plus(30), 4),
        ]
    )


def test_hash_based_rule_matching_equals_brute_force(spark):
    join_keys = ("season_code", "dept", "class", "mdo_uda")
    rows = list(product([None, "SP", "sp"], [None, 1, 2], [None, 1], [None, 0, 25]))
    schema = "{} int, season_code string, dept int, class int, mdo_uda int"
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]

    def matches_rule(fact, rule):
        fact = (*fact[:3], fact[3] or 0)
        return all(
            fact_value is not None and rule_value in (None, fact_value)
            for fact_value, rule_value in zip(fact, rule)
        )

    matched_df = rules.match_rules(
        create_df(spark, schema.format("fact"), *indexed_rows),
        create_df(spark, schema.format("rule"), *indexed_rows),
        join_keys,
    )
    pairs = product(enumerate(rows), repeat=2)
    expected = [(i, j) for (i, fact), (j, rule) in pairs if matches_rule(fact, rule)]
    assert bag(matched_df, "fact", "rule") == bag(expected)


def test_filter_best_ranked_keeps_ties_and_ranks_nulls_last(spark):
    matches_df = create_df(
        spark,
        "id int, key int, rank int",
        (1, 1, 5),
        (2, 1, 5),
        (3, 1, 9),
        (4, 1),
        (5, 2),
    )
    assert collect_by_key(
        rules.filter_best_ranked(matches_df, ["key"]), "id", "rank"
    ) == {1: 5, 2: 5, 5: None}

"""Run settings and the ranked wildcard rules that determine plan timing and pricing policy."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.config import RunSettings
from redtag.errors import SettingsError
from redtag.keys import PARAMETER_KEYS, PLAN_GROUP_KEYS
from redtag.operators.joins import broadcast_if_small, join_small

log = logging.getLogger(__name__)

# Maps variable names in the setup table to RunSettings fields.
SETTING_FIELDS = {
    "MDO_PLAN_ON_ORDER_WEEKS": "order_weeks",
    "G_MDO_PLAN_ON_ORDER_WEEKS": "special_chain_order_weeks",
    "MDO_PLAN_DC_ON_HANDS_THRESHOLD": "stock_threshold",
    "MDO_RECOMMEND_DELAY_WEEKS_PCMS": "delay_weeks",
}

# Season code for products sold year-round.
SEASONLESS = "SL"

# Most rules specify a season or a department, so these are the most selective hash join keys.
_HASHED_KEYS = ("season_code", "dept")


def run_settings(settings: DataFrame) -> DataFrame:
    """Return one row per required setting, valid if it has exactly one record and is non-null."""
    names = F.explode(F.lit(list(SETTING_FIELDS))).alias("variable_name")
    required = settings.sparkSession.range(1, numPartitions=1).select(names)
    stored = settings.filter(F.col("variable_name").isin(*SETTING_FIELDS)).selectExpr(
        "variable_name", "numeric_value", "true AS stored"
    )
    return (
        stored.unionByName(required, allowMissingColumns=True)
        .groupBy("variable_name")
        .agg(
            F.count("stored").alias("row_cnt"),
            F.expr("if(count(stored) = 1, max(numeric_value), NULL) AS numeric_value"),
        )
        .withColumn("is_valid", F.col("numeric_value").isNotNull())
    )


def read_settings(settings: DataFrame) -> RunSettings:
    """Parse the required settings. Raises `SettingsError` listing any that are invalid."""
    values, errors = _parse_settings(settings)
    if errors:
        raise SettingsError("invalid settings: " + "; ".join(errors))
    return RunSettings(**values)


def read_settings_with_defaults(settings: DataFrame) -> RunSettings:
    """Parse the settings, falling back to defaults for invalid ones. For reports only."""
    values, errors = _parse_settings(settings)
    if errors:
        log.warning("assuming the customary values, as %s", "; ".join(errors))
    return RunSettings(**values)


def _parse_settings(settings: DataFrame) -> tuple[dict[str, int], list[str]]:
    values, errors = {}, []
    for setting in sorted(run_settings(settings).collect()):
        name = setting.variable_name
        if setting.is_valid:
            values[SETTING_FIELDS[name]] = setting.numeric_value
        elif setting.row_cnt == 1:
            errors.append(f"{name} has no value")
        else:
            errors.append(f"{name} has {setting.row_cnt} records")
    return values, errors


def get_chain_id_by_name(classes: DataFrame, chain_name: str) -> int:
    """Look up a chain ID by name. Raises `SettingsError` unless exactly one chain matches."""
    matches = classes.filter(F.col("chain_name") == chain_name).filter(
        "chain_id IS NOT NULL"
    )
    min_id, max_id = matches.agg(F.min("chain_id"), F.max("chain_id")).first()
    if min_id is None or min_id != max_id:
        raise SettingsError(f"{chain_name!r} must be the name of exactly one chain")
    return min_id


def add_parameter_outdates(rules: DataFrame, outdates: DataFrame) -> DataFrame:
    """Add the outdate for each timing rule's fiscal month and week, or null if there is none."""
    return join_small(
        rules, outdates, ["fiscal_month_outdate", "fiscal_week_outdate"], "left"
    )


def is_unexpired(run_date: date) -> Column:
    """True for timing rules that are seasonless or have an outdate after the run date."""
    season = F.col("season_code")
    return season.isNotNull() & ((season == SEASONLESS) | (F.col("outdate") > run_date))


def _next_outdate(run_date: date) -> Column:
    window = Window.partitionBy(*PARAMETER_KEYS, "rank")
    return F.min(F.when(F.col("outdate") > run_date, F.col("outdate"))).over(window)


def is_in_force(run_date: date) -> Column:
    """True for timing rules that are seasonless or are next to expire for their keys and rank."""
    return (F.col("season_code") == SEASONLESS) | (
        F.col("outdate") == _next_outdate(run_date)
    )


def active_parameters(dated_rules: DataFrame, run_date: date) -> DataFrame:
    """Return the timing rules that are active on the run date.

    Seasonless rules are always active. Seasonal rules use the next outdate for their keys and
    rank, combined with the durations of every rule with the same keys, including expired ones.
    """
    duration_columns = ("min_selling_week", "plan_duration_week")
    key_window = Window.partitionBy(
        "season_code", *(F.expr(f"coalesce({key}, 0)") for key in PARAMETER_KEYS[1:])
    )
    next_outdate = _next_outdate(run_date)
    is_seasonless = F.col("season_code") == SEASONLESS
    rule_durations = F.struct(*duration_columns)
    return (
        dated_rules.withColumns(
            {
                "outdate": F.when(is_seasonless, F.col("outdate")).otherwise(
                    next_outdate
                ),
                "durations": F.when(is_seasonless, F.array(rule_durations)).otherwise(
                    F.collect_set(rule_durations).over(key_window)
                ),
            }
        )
        .filter(is_unexpired(run_date))
        .selectExpr(*PARAMETER_KEYS, "rank", "outdate", "inline(durations)")
        .distinct()
    )


def match_rules(
    facts: DataFrame,
    rules: DataFrame,
    wildcard_keys: Sequence[str],
    exact_keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each fact to every matching rule, adding the rule's non-key columns.

    For ``wildcard_keys``, a null in a rule matches any value, but a null in a fact matches no
    rule. The exception is a null plan group, treated as 0 so rules can target ungrouped products.

    Wildcard conditions alone would force a nested loop join. To allow a hash join, each fact
    probes the most selective keys with both its own value and null. With ``how="left"``, every
    unmatched probe produces a row with null rule columns.
    """
    hash_keys = [key for key in wildcard_keys if key in _HASHED_KEYS]
    for key in hash_keys:
        facts = facts.withColumn(
            f"_probe_{key}", F.expr(f"explode(array({key}, NULL))")
        )
    fact_exprs = {
        key: f"coalesce({key}, 0)" if key in PLAN_GROUP_KEYS else key
        for key in wildcard_keys
    }
    conditions = [
        *(f"{key} = _rule_{key}" for key in exact_keys),
        *(f"_probe_{key} <=> _rule_{key}" for key in hash_keys),
        *(
            f"{expr} = coalesce(_rule_{key}, {expr})"
            for key, expr in fact_exprs.items()
        ),
    ]
    rule_keys = {key: f"_rule_{key}" for key in (*exact_keys, *wildcard_keys)}
    rules = broadcast_if_small(rules.withColumnsRenamed(rule_keys))
    matches = facts.join(rules, F.expr(" AND ".join(conditions)), how)
    return matches.drop(*rule_keys.values(), *(f"_probe_{key}" for key in hash_keys))


def filter_best_ranked(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the matches with the lowest rank value per key, including ties. Null ranks sort last.

    Matches per key are bounded by the setup table, so window partitions stay small.
    """
    window = Window.partitionBy(*keys).orderBy(F.col("rank").asc_nulls_last())
    return (
        matches.withColumn("_place", F.rank().over(window))
        .filter("_place = 1")
        .drop("_place")
    )

"""Audit rule coverage of the merchandise that is ready for planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.keys import OVERRIDE_KEYS
from redtag.operators.rules import match_rules

MISSING_OVERRIDE_ALERT = 24


def find_rule_gaps(
    candidate_log: DataFrame, rules: DataFrame, keys: Sequence[str] = OVERRIDE_KEYS
) -> DataFrame:
    """Find the combinations of merch_type and ``keys`` that match no rule of any rank."""
    matches = match_rules(
        candidate_log.select("merch_type", *keys),
        rules.selectExpr(*keys, "true AS matched"),
        keys,
        how="left",
    )
    match_counts = matches.groupBy("merch_type", *keys).agg(
        F.count("matched").alias("rule_cnt")
    )
    return match_counts.filter("rule_cnt = 0").drop("rule_cnt")


def missing_parameter_report(gaps: DataFrame) -> DataFrame:
    """Report timing rule gaps at the granularity that planners use to define rules."""
    return gaps.select("season_code", "group_no", "dept", "class", "mdo_uda").distinct()


def build_missing_override_alerts(gaps: DataFrame) -> DataFrame:
    """Build one alert per department that has merchandise without a pricing policy."""
    return gaps.select(
        F.lit(MISSING_OVERRIDE_ALERT).alias("alert_code"),
        F.lit("Merchandise ready for markdown has no pricing policy").alias("subject"),
        "dept",
    ).distinct()


def summarise_rule_usage(
    candidates: DataFrame, rules: DataFrame, keys: Sequence[str], is_eligible: Column
) -> DataFrame:
    """Count the matched, won and tied candidates for each rule, and assign it a verdict.

    Among matching rules that satisfy ``is_eligible``, the lowest rank wins, with nulls last.
    Candidates with the same keys get the same result, so they are pre-aggregated and matched once.
    """
    candidate_counts = candidates.groupBy(*keys).agg(
        F.count("*").alias("candidate_cnt")
    )
    rules = rules.select("setup_id", "rank", *keys, is_eligible.alias("competes"))
    key_window = Window.partitionBy(*keys)
    match_rank = F.rank().over(
        key_window.orderBy(F.desc("competes"), F.asc_nulls_last("rank"))
    )
    match_results = (
        match_rules(candidate_counts, rules, keys)
        .withColumn("won", F.col("competes") & (match_rank == 1))
        .withColumn("tied", F.col("won") & (F.count_if("won").over(key_window) > 1))
        .select("setup_id", "rank", "candidate_cnt", "won", "tied")
    )
    all_rules = rules.selectExpr("setup_id", "rank", "0L AS candidate_cnt")
    verdict = F.expr("""CASE WHEN matched_cnt = 0 THEN 'unused'
                WHEN won_cnt = 0 THEN 'shadowed'
                WHEN tied_cnt > 0 THEN 'ambiguous'
                ELSE 'ok'
           END""")
    return (
        match_results.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("setup_id", "rank")
        .agg(
            F.expr("sum(candidate_cnt) AS matched_cnt"),
            F.expr("sum(if(won, candidate_cnt, 0)) AS won_cnt"),
            F.expr("sum(if(tied, candidate_cnt, 0)) AS tied_cnt"),
        )
        .withColumn("verdict", verdict)
    )

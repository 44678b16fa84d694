"""Predict a style's season from its class, price and arrival date.

The model is naive Bayes, so training only requires counts. Subtracting a style's own label from the
counts gives an exact leave-one-out prediction. Predictions for labeled styles are therefore free of
label leakage, and their agreement with the known seasons measures the model's accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.operators.joins import lookup
from redtag.sources.scratch import materialize

# Features have low cardinality so that the counts for each value are meaningful.
_FEATURES = {
    "merch_class": "concat(dept, '/', class)",
    "arrival_fortnight": "floor(mean_arrival / 14)",
    "price_band": "floor(2 * log2(mean_price))",
}

# Smoothing pseudo-counts added to each feature value, distributed according to the season prior.
_PRIOR_VOTES = 4


def get_known_seasons(season_attributes: DataFrame, skus: DataFrame) -> DataFrame:
    """Return each style's known_season, which is null unless its SKUs have exactly one season."""
    return (
        lookup(season_attributes, skus.select("item", "style"), ["item"], "inner")
        .groupBy("style")
        .agg(
            F.expr(
                "if(min(code_desc) = max(code_desc), min(code_desc), NULL) AS known_season"
            )
        )
    )


def style_features(
    styles: DataFrame, seasons: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return one row per style with its known season and features, all of which are nullable."""
    style_stats = snapshots.groupBy("style").agg(
        F.expr("avg(unix_date(date(first_received))) AS mean_arrival"),
        F.expr("avg(original_retail) AS mean_price"),
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    return (
        styles.join(seasons, "style", "left")
        .join(style_stats, "style", "left")
        .selectExpr("style", "known_season", *feature_exprs)
    )


def _votes(styles: DataFrame, output_col: str, *group_cols: str) -> DataFrame:
    counts = (
        styles.filter("known_season IS NOT NULL")
        .groupBy(*group_cols, "known_season")
        .count()
    )
    counts_map = F.expr(
        "map_from_entries(sort_array(collect_list(struct(known_season, count))))"
    )
    return counts.groupBy(*group_cols).agg(counts_map.alias(output_col))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _weight(season: Column) -> Column:
    """Return the unnormalized leave-one-out posterior of a season for the row's style."""
    known_season = F.col("known_season")

    def leave_one_out_count(counts_col: str) -> Column:
        own_count = season.eqNullSafe(known_season).cast("int")
        return F.zeroifnull(F.try_element_at(counts_col, season) - own_count)

    total_count = _array_sum(F.map_values("all_votes")) - known_season.isNotNull().cast(
        "int"
    )
    prior = F.try_divide(leave_one_out_count("all_votes"), total_count)
    likelihoods = (
        F.try_divide(leave_one_out_count(f"{name}_votes"), prior) + _PRIOR_VOTES
        for name in _FEATURES
    )
    return F.zeroifnull(math.prod(likelihoods, start=prior))


def predict_seasons(features: DataFrame) -> DataFrame:
    """Return each style's leave-one-out predicted_season and confidence.

    Both are null only if no style has a known season. If exactly one style is labeled, it has no
    training data and is assigned its own season with confidence 0.
    """
    styles = materialize(features, "style_features")
    with_counts = styles.withColumn("all_votes", _votes(styles, "votes").scalar())
    for feature in _FEATURES:
        with_counts = lookup(
            with_counts, _votes(styles, f"{feature}_votes", feature), [feature]
        )
    scores = F.transform(
        F.map_keys("all_votes"),
        lambda season: F.struct(
            _weight(season).alias("weight"), season.alias("season")
        ),
    )
    best = F.array_max("odds")
    total = _array_sum(F.col("odds.weight"))
    return with_counts.withColumn("odds", scores).select(
        "style",
        "known_season",
        best["season"].alias("predicted_season"),
        (best["weight"] / F.when(total == 0, 1.0).otherwise(total)).alias("confidence"),
    )

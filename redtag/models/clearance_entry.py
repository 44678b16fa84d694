"""Predict the probability that full-price stock enters clearance within a week.

A logistic regression is trained on one week's full-price store-product pairs and their outcomes,
then scores the following week's pairs. Stock enters clearance as it ages, and does so sooner if
other stores have already marked the product down or if the store has a high clearance share.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import ON_SALE, all_present
from redtag.keys import GEO_PROD
from redtag.operators.joins import lookup
from redtag.sources.scratch import materialize

_WEEK = timedelta(days=7)

# Cap the age: higher values add no signal, and bad dates would distort the fit.
_MAX_AGE_WEEKS = 26
_AGE_WEEKS_EXPR = (
    f"least(greatest(datediff(snapshot_dt, last_received) div 7, 0), {_MAX_AGE_WEEKS})"
)

# Features are coarsely bucketed, so any dataset reduces to a few thousand distinct combinations.
_FEATURES = {
    "age": _AGE_WEEKS_EXPR,
    "age_squared": f"pow({_AGE_WEEKS_EXPR} - {_MAX_AGE_WEEKS // 4}, 2)",
    "age_unknown": "last_received IS NULL",
    "product_share": "rint(10 * sqrt(product_share))",
    "store_share": "rint(20 * sqrt(store_share))",
}


def pair_weeks(snapshots: DataFrame, snapshot_dates: list[date]) -> DataFrame:
    """Return current and next-week clearance status per date and store-product pair on sale.

    Each snapshot row supplies both its own week's state and the previous week's label, so a single
    aggregation computes both. Data from the following week affects only the ``entered`` label.
    """
    stacked = (
        snapshots.filter(f"{ON_SALE} AND {all_present(GEO_PROD)}")
        .filter(
            F.col("snapshot_dt").isin(
                [*snapshot_dates, *(day + _WEEK for day in snapshot_dates)]
            )
        )
        .selectExpr(
            *GEO_PROD,
            """stack(2, snapshot_dt, status = 'CLEARANCE', date(last_received), false,
                        date_sub(snapshot_dt, 7), NULL, NULL, status = 'CLEARANCE')
               AS (snapshot_dt, clearance, last_received, entered)""",
        )
    )
    return (
        stacked.filter(F.col("snapshot_dt").isin(snapshot_dates))
        .groupBy("snapshot_dt", *GEO_PROD)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("clearance", "last_received", "entered")
            )
        )
        .filter("clearance IS NOT NULL")
    )


def build_full_price_examples(pairs: DataFrame) -> DataFrame:
    """Build examples for one week's non-clearance pairs, with features from that week only."""
    examples = pairs.filter("NOT clearance")
    for join_key, share_col in (
        ("prod_id", "product_share"),
        ("geo_id", "store_share"),
    ):
        shares = pairs.groupBy(join_key).agg(
            F.expr(f"count_if(clearance) / count(*) AS {share_col}")
        )
        examples = lookup(examples, shares, [join_key])
    feature_exprs = (f"double({sql}) AS {name}" for name, sql in _FEATURES.items())
    return examples.selectExpr(*GEO_PROD, "entered", *feature_exprs)


def fit_entry_probability(examples: DataFrame) -> Column:
    """Fit the model and return the clearance entry probability as a column expression.

    Identical examples are aggregated into one weighted row, so the full dataset is scanned only
    once. The aggregated rows are sorted to make the fit exactly reproducible.
    """
    weighted_examples = examples.groupBy("entered", *_FEATURES).agg(
        F.count("*").alias("weight")
    )
    weighted_examples = materialize(
        weighted_examples.orderBy("entered", *_FEATURES), "cells"
    )
    all_entered, any_entered = weighted_examples.agg(
        F.bool_and("entered"), F.bool_or("entered")
    ).first()
    if all_entered or not any_entered:
        return F.lit(1.0 if all_entered else 0.0)
    training_data = weighted_examples.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("entered").cast("double").alias("label"),
        "weight",
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(training_data)
    terms = (
        float(coef) * F.col(name) for coef, name in zip(model.coefficients, _FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_clearance_entry(snapshots: DataFrame, snapshot_date: date) -> DataFrame:
    """Score full-price pairs on ``snapshot_date`` with a model trained on the previous week.

    ``entered`` is the ground-truth label for evaluation. It is false for all rows until the
    following week's snapshot is available. Without training data, every probability is 0.
    """
    weeks = [snapshot_date - _WEEK, snapshot_date]
    pairs = materialize(pair_weeks(snapshots, weeks), "pair_weeks")
    training_data, scoring_data = (
        build_full_price_examples(pairs.filter(F.col("snapshot_dt") == week))
        for week in weeks
    )
    return scoring_data.select(
        *GEO_PROD, "entered", fit_entry_probability(training_data).alias("probability")
    )

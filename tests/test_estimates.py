"""Test approximate and predictive queries against exact results or held-out data."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from redtag.config import SplitLimits
from redtag.models import clearance_entry, seasons, store_clusters
from redtag.operators import stock_reports
from redtag.queries import predictions, stock
from redtag.queries.plain_sql import render_sql
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    bag,
    collect_by_key,
    create_input_database,
    run_date_plus,
    create_df,
    table,
)

ON_SALE_FILTER = "status IN ('ACTIVE', 'CLEARANCE')"
STYLES_SCHEMA = """style long, known_season string, merch_class string, arrival_fortnight long,
            price_band long"""


@pytest.fixture(scope="module")
def sample(sample_dir):
    connection = create_input_database(sample_dir)
    return lambda sql: connection.execute(
        render_sql(f"-- uses: style_rows, store_groups\n{sql}")
    )


def test_plan_size_estimates_are_close_to_exact_counts(spark, sample_dir, sample):
    estimates = {
        row[:4]: row[4:] for row in stock.approx_plan_sizes(spark, sample_dir).collect()
    }
    expected = sample(f"""SELECT snapshot_dt, dept, class, cluster_group_id, count(*),
                   count(DISTINCT (style, colour)), count(DISTINCT (style, colour, loc))
            FROM geo_prod JOIN style_rows USING (style) JOIN store_groups ON store = loc
            WHERE {ON_SALE_FILTER} AND colour IS NOT NULL GROUP BY ALL""").fetchall()
    assert estimates.keys() == {row[:4] for row in expected}
    for *key, row_count, product_count, pair_count in expected:
        estimate = estimates[tuple(key)]
        assert estimate[0] == row_count
        assert estimate[1:3] == pytest.approx(
            (product_count, pair_count), rel=0.05, abs=2
        )


def test_large_estimates_are_independent_of_duplicates_order_and_partitioning(spark):
    styles_df = create_df(spark, "style long, dept int, class int", (1, 1, 1))
    groups_df = create_df(spark, "store long, cluster_group_id int", (1, 1)).hint(
        "broadcast"
    )

    def estimate_plan_size(ids_df):
        snapshot_df = ids_df.selectExpr(
            "current_date() snapshot_dt",
            "'ACTIVE' status",
            "1L style",
            "id colour",
            "1L store",
        )
        sizes_df = stock_reports.approx_plan_sizes(
            snapshot_df, styles_df, groups_df, SplitLimits()
        )
        return tuple(
            sizes_df.select("product_est", "geo_prod_est", "may_split").first()
        )

    baseline = estimate_plan_size(spark.range(0, 50_000, 1, 1))
    assert baseline == estimate_plan_size(
        spark.range(49_999, -1, -1, 7).union(spark.range(0, 9_000, 1, 1))
    )
    assert baseline == pytest.approx((50_000, 50_000, True), rel=0.05)


def test_approx_stock_age_matches_exact_percentiles(spark, sample_dir, sample):
    quantiles = ", ".join(f"quantile_disc(age, {q})" for q in (0.1, 0.5, 0.9, 0.99))
    expected = sample(
        f"""SELECT dept, status, count(*), min(age), max(age), {quantiles}
            FROM (SELECT *, $run_date - last_received::DATE AS age FROM geo_prod)
            LEFT JOIN style_rows USING (style)
            WHERE snapshot_dt = $run_date AND {ON_SALE_FILTER} AND age IS NOT NULL GROUP BY ALL"""
    )
    assert_same_rows(stock.approx_stock_age(spark, sample_dir), expected.fetchall())


def test_season_predictions_outperform_majority_class_baseline(
    spark, sample_dir, sample
):
    rows = predictions.predict_missing_season(spark, sample_dir).collect()
    season_counts = Counter(row.known_season for row in rows if row.known_season)
    correct_count = sum(row.known_season == row.predicted_season for row in rows)
    expected = sample(
        """SELECT s.style, if(count(DISTINCT c.code_desc) = 1, min(c.code_desc), NULL)
           FROM style_rows s
           LEFT JOIN item_master k ON k.style = s.style AND k.item_level = 'SKU'
           LEFT JOIN item_udas u ON u.item = k.item AND u.uda_id = 10 AND u.uda_type = 'LOV'
           LEFT JOIN (SELECT code_detail.* FROM plan_setup) c
             ON c.code_type = '10' AND c.code = u.uda_value::VARCHAR
           GROUP BY ALL"""
    )
    assert_same_rows([row[:2] for row in rows], expected.fetchall())
    assert all(
        row.predicted_season in season_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    assert (correct_count - max(season_counts.values())) / season_counts.total() > 0.25


def test_season_prediction_has_no_label_leakage(spark):
    other_styles = [
        (2, "SP", "1/1", 5, 3),
        (3, "SP", "1/1", 6, 3),
        (4, "FA", "1/2", 5, None),
        (5,),
    ]

    def predict(known_season):
        styles_df = create_df(
            spark, STYLES_SCHEMA, (1, known_season, "1/1", 5, 3), *other_styles
        )
        predictions_df = seasons.predict_seasons(styles_df).filter("style = 1")
        return bag(predictions_df, "predicted_season", "confidence")

    assert predict(None) == predict("FA") == predict("unheard of")


@pytest.mark.parametrize(
    ("known", "expected"), [(None, (None, None)), ("SP", ("SP", 0.0))]
)
def test_single_style_prediction_has_null_or_zero_confidence(spark, known, expected):
    predictions_df = seasons.predict_seasons(
        create_df(spark, STYLES_SCHEMA, (1, known))
    )
    assert bag(predictions_df, "predicted_season", "confidence") == bag([expected])


def test_clearance_scores_meet_auc_and_calibration_thresholds_on_holdout_week(
    spark, sample_dir, sample
):
    scored = predictions.predict_clearance_entry(spark, sample_dir).toArrow()
    expected = sample(
        """SELECT geo_id, prod_id, count(*) FILTER (status = 'CLEARANCE' AND NOT before) > 0
           FROM (SELECT *, snapshot_dt < $run_date AS before FROM geo_prod)
           WHERE snapshot_dt >= $run_date - 7 AND geo_id IS NOT NULL AND prod_id IS NOT NULL
           GROUP BY ALL
           HAVING count(*) FILTER (status = 'ACTIVE' AND before) > 0
              AND count(*) FILTER (status = 'CLEARANCE' AND before) = 0"""
    )
    assert_same_rows(scored.drop_columns("probability"), expected.fetchall())
    labels = np.array(scored["entered"])
    scores = np.array(scored["probability"])
    negative_scores = np.sort(scores[~labels])
    auc = np.searchsorted(negative_scores, scores[labels]).mean() / len(negative_scores)
    assert auc > 0.75
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.015)


def test_clearance_model_stays_calibrated_with_large_feature_groups(spark, sample_dir):
    scored_df = predictions.predict_clearance_entry(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    )
    predicted_rate, actual_rate = scored_df.selectExpr(
        "avg(probability)", "avg(int(entered))"
    ).first()
    assert predicted_rate == pytest.approx(actual_rate, abs=0.015)


def test_holdout_week_does_not_leak_into_clearance_scores(spark):
    def compute_scores(*weekly_statuses):
        rows = [
            {
                "geo_id": i,
                "prod_id": i // 2,
                "snapshot_dt": snapshot_dt,
                "status": status,
            }
            for snapshot_dt, status_codes in zip(
                (RUN_DATE, run_date_plus(-7), run_date_plus(-14)), weekly_statuses
            )
            for i, status in enumerate(
                map({"A": "ACTIVE", "C": "CLEARANCE"}.get, status_codes)
            )
        ]
        scored_df = clearance_entry.predict_clearance_entry(
            table(spark, "geo_prod", *rows), run_date_plus(-7)
        )
        return collect_by_key(scored_df, "geo_id", "probability")

    assert compute_scores("CCCCCC", "CCACAA", "CAAAAA") == pytest.approx(
        compute_scores("", "CCACAA", "CAAAAA")
    )
    assert compute_scores("C", "A") == compute_scores("C", "A", "A") == {0: 0.0}


def test_proposed_clusters_converge_with_lower_inertia_than_existing_clusters(
    spark, sample_dir, sample
):
    proposed = sorted(predictions.propose_store_clusters(spark, sample_dir).collect())
    shares_pdf = sample(
        f"""SELECT loc, group_no, avg((status = 'CLEARANCE')::INT) AS share
            FROM geo_prod JOIN style_rows USING (style) JOIN merch_classes USING (dept, class)
            WHERE snapshot_dt = $run_date AND {ON_SALE_FILTER} AND group_no IS NOT NULL
              AND loc IN (SELECT store FROM store_master)
            GROUP BY ALL"""
    ).df()
    profiles_pdf = shares_pdf.pivot(
        index="loc", columns="group_no", values="share"
    ).fillna(0)
    assert list(profiles_pdf.index) == [row.store for row in proposed]

    def get_centroid_distances(clusters):
        return np.linalg.norm(
            profiles_pdf - profiles_pdf.groupby(clusters).transform("mean"), axis=1
        )

    clusters = np.array([row.proposed_cluster for row in proposed])
    proposed_dists = get_centroid_distances(clusters)
    existing_dists = get_centroid_distances(
        np.array([str(r.cluster_value) for r in proposed])
    )
    centroids = profiles_pdf.groupby(clusters).mean().to_numpy()
    min_dists = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert [row.distance for row in proposed] == pytest.approx(proposed_dists, abs=1e-9)
    assert np.mean(proposed_dists <= min_dists + 1e-9) >= 0.95
    assert np.sum(proposed_dists**2) <= 0.7 * np.sum(existing_dists**2)


@pytest.mark.parametrize(("k", "distances"), [(1, [0.25, 0.25, 0.5]), (9, [0, 0, 0])])
def test_clustering_handles_single_cluster_and_more_clusters_than_stores(
    spark, k, distances
):
    profiles_df = create_df(
        spark,
        "store long, profile array<double>, cluster_value int, row_cnt long",
        *enumerate([[0.0], [0.0], [0.75]]),
    )
    proposed = sorted(store_clusters.propose_clusters(profiles_df, k).collect())
    assert [row.distance for row in proposed] == pytest.approx(distances)
    assert all(1 <= row.proposed_cluster <= k for row in proposed)

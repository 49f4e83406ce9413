"""Tests for metrics, calibration and tiers against hand-computed or brute-force results."""

import random

import numpy as np
import pandas as pd
import pytest

from holdfast.columns import CUSTOMER
from holdfast.operators import evidence, metrics
from holdfast.operators.frames import create_small_table
from holdfast.plans.evaluation import queries as evaluation
from tests.support import assert_rows_equal, parse_date, compute_pairwise_auc

SCORES = [0.9, 0.8, 0.8, 0.4, 0.3, 0.1]
LABELS = [1, 0, 1, 0, 1, 0]


def predictions(spark, scores, labels, model="m"):
    rows = [
        (model, f"c{i:05d}", parse_date("2024-01-01"), int(label), float(score))
        for i, (score, label) in enumerate(zip(scores, labels))
    ]
    schema = f"model string, {CUSTOMER} string, datevalue date, label int, score double"
    return create_small_table(spark, rows, schema)


def get_calibrated_probabilities(spark, calibration, scores) -> list[float | None]:
    calibrated_df = calibration.transform(
        create_small_table(spark, enumerate(scores), "i int, score double")
    )
    return [row.calibrated_prob for row in sorted(calibrated_df.collect())]


def test_auc_counts_ties_as_half_and_precision_is_not_interpolated(spark):
    metrics_df = metrics.compute_ranking_metrics(
        metrics.rank_scores(predictions(spark, SCORES, LABELS))
    )
    assert_rows_equal(metrics_df, [("m", 6, 3, 13 / 18, (1 + 2 / 3 + 3 / 5) / 3)])


def test_auc_handles_pair_counts_exceeding_64_bits(spark):
    scale = 10**12
    rows = [(0.9, 4 * scale, 3 * scale), (0.1, 4 * scale, scale)]
    counts_df = create_small_table(
        spark, rows, "score double, n bigint, churners bigint"
    )
    metrics_df = metrics.compute_ranking_metrics(
        metrics.with_cumulative_counts(counts_df, []), []
    )
    assert metrics_df.first().roc_auc == pytest.approx(0.75)


def test_weight_of_evidence_is_positive_for_low_risk(spark):
    segments_df = create_small_table(
        spark, [("A", 4, 3), (None, 4, 1)], "kind string, n int, events int"
    )
    woe_df = evidence.compute_woe_table(segments_df, ["kind"])
    log_odds = float(np.log(7 / 3))
    assert_rows_equal(
        woe_df.select("category", "woe"), [("A", -log_odds), (None, log_odds)]
    )
    assert_rows_equal(
        evidence.compute_information_values(woe_df),
        [("kind", 0.8 * log_odds, "suspicious", 2)],
    )


@pytest.mark.parametrize(
    ("width", "churn_rate"),
    [(1.0, 0.3), (1.0, 0.002), (0.002, 0.3), (1e-9, 0.3), (0.0, 0.3)],
)
def test_approximate_metrics_are_accurate_across_score_ranges(spark, width, churn_rate):
    rng = np.random.default_rng(3)
    risk = rng.random(4_000)
    scores = risk * width
    labels = rng.random(4_000) < 2 * churn_rate * risk
    estimate = metrics.approx_ranking_metrics(
        predictions(spark, scores, labels)
    ).first()
    expected_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels]]
    )
    assert (estimate.n, estimate.churners) == (4_000, labels.sum())
    assert estimate.roc_auc == pytest.approx(
        compute_pairwise_auc(labels, scores), abs=0.002
    )
    assert estimate.average_precision == pytest.approx(expected_precision, abs=0.005)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approximate_metrics_match_exact_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_metrics = sorted(evaluation.pooled_model_metrics(spark, data_dir).collect())
    estimates = sorted(evaluation.approx_model_metrics(spark, data_dir).collect())
    for estimate, exact in zip(estimates, exact_metrics, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate.roc_auc == pytest.approx(exact.roc_auc, abs=0.002)
        assert estimate.average_precision == pytest.approx(
            exact.average_precision, abs=0.005
        )

"""Tests for survival curves, model comparison and outreach replay against reference results."""

import datetime
import itertools
import random

import numpy as np
import pytest

from holdfast.columns import CUSTOMER
from holdfast.operators.comparison import compare_model_pairs
from holdfast.operators.frames import create_small_table
from holdfast.operators.replay import replay_contacts, summarize_replay
from holdfast.operators.survival import compute_survival_curves
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("like_a_cluster")

MONTHS = [datetime.date(2025, month, 1) for month in (1, 2, 3, 4, 6)]


def predictions(spark, rows):
    schema = f"model string, {CUSTOMER} string, datevalue date, label int, score double"
    return create_small_table(spark, rows, schema)


def test_survival_curve_handles_delayed_entry_and_stays_at_zero(spark):
    rows = [
        (0, 10, True),
        (0, 10, False),
        (10, 20, True),
        (5, 15, False),
        (30, 40, True),
    ]
    rows = [*(("a", *row) for row in rows), ("b", 0, 50, False)]
    spells_df = create_small_table(
        spark, rows, "channel string, entry long, exit long, left boolean"
    )
    expected_by_channel = [
        ("a", 10, 3, 1, 2 / 3),
        ("a", 20, 1, 1, 0.0),
        ("a", 40, 1, 1, 0.0),
    ]
    expected_overall = [
        ("All", 10, 4, 1, 3 / 4),
        ("All", 20, 2, 1, 3 / 8),
        ("All", 40, 2, 1, 3 / 16),
    ]
    assert_rows_equal(
        compute_survival_curves(spells_df, "channel"),
        expected_by_channel + expected_overall,
    )


def test_model_comparison_matches_pairwise_auc_reference(spark):
    rng = random.Random(0)
    labels = {
        (f"c{n}", day): int(n % 3 == day.month % 2) for n in range(40) for day in MONTHS
    }
    scores = {
        model: {key: (rng.randrange(6) + signal * labels[key]) / 10 for key in keys}
        for model, signal in {"B": 0, "a": 3, "é": 3}.items()
        for keys in [rng.sample(sorted(labels), 170)]
    }
    expected = []
    for model_a, model_b in itertools.combinations(scores, 2):
        shared_keys = sorted(scores[model_a].keys() & scores[model_b].keys())
        negatives, positives = (
            [key for key in shared_keys if labels[key] == n] for n in (0, 1)
        )
        concordance = [
            (
                np.sign(
                    [
                        [model_scores[pos] - model_scores[neg] for neg in negatives]
                        for pos in positives
                    ]
                )
                + 1
            )
            / 2
            for model_scores in (scores[model_a], scores[model_b])
        ]
        diff = concordance[0] - concordance[1]
        influences = np.append(
            *((diff - diff.mean()).sum(axis) / diff.size for axis in (0, 1))
        )
        cluster_ids = np.unique(
            [customer for customer, _ in negatives + positives], return_inverse=True
        )[1]
        cluster_sums = np.bincount(cluster_ids, influences)
        std_error = np.sqrt(
            len(cluster_sums) / (len(cluster_sums) - 1) * np.sum(cluster_sums**2)
        )
        metrics = concordance[0].mean(), concordance[1].mean(), diff.mean(), std_error
        significant = bool(abs(diff.mean()) > 1.96 * std_error)
        expected.append(
            (
                model_a,
                model_b,
                len(shared_keys),
                len(cluster_sums),
                *metrics,
                significant,
            )
        )
    rows = [
        (m, *key, labels[key], score)
        for m in scores
        for key, score in scores[m].items()
    ]
    assert [row[-1] for row in expected] == [True, True, False]
    assert_rows_equal(compare_model_pairs(predictions(spark, rows)), expected)


def test_auc_requires_both_classes_and_standard_error_requires_two_customers(spark):
    rows = [(model, "one", MONTHS[n], n, n / 2) for model in "ab" for n in (0, 1)]
    rows += [
        (model, customer, MONTHS[0], 0, 0.5) for model in "cd" for customer in "xy"
    ]
    assert_rows_equal(
        compare_model_pairs(predictions(spark, rows)),
        [("a", "b", 2, 1, 1.0, 1.0, 0.0, None, None), ("c", "d", 2, 2, *[None] * 5)],
    )


def test_cooldown_includes_last_day_and_can_exclude_all_customers(spark):
    rows = [
        ("m", customer, month, 1, 0.5)
        for customer in ("b", "B", "a")
        for month in MONTHS
    ]
    scored_df = predictions(spark, rows)
    contacts_df = replay_contacts(scored_df, rest_days=[89, 90])
    # April 1 is 90 days after January 1.
    contacted = {89: ["B", "a", "b", "B", "a"], 90: ["B", "a", "b", None, "B"]}
    expected = [
        (cooldown, customer, month)
        for cooldown in contacted
        for customer, month in zip(contacted[cooldown], MONTHS)
    ]
    assert_rows_equal(
        contacts_df.drop("score", "label"), [row for row in expected if row[1]]
    )
    summary_df = summarize_replay(contacts_df, scored_df, [89, 90]).filter(
        "month(datevalue) = 4"
    )
    assert_rows_equal(
        summary_df.drop("datevalue"),
        [(89, 3, 1, 1, 0, 0, 1.0), (90, 3, 0, 0, 0, 0, 1.0)],
    )

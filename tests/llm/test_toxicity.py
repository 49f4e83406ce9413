"""Tests for parameter recovery and held-out predictions of the ordinal toxicity model."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.toxicity import fit_cumulative_link, fit_severity
from holdfast.llm.words import split_words
from holdfast.operators.frames import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Synthetic placeholders for toxic words, in order of increasing severity.
MARKERS = ["", "grumble", "snarl", "roar"]


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, grade int")


def graded(doc_id):
    return doc_id, " ".join(
        [*random_words(doc_id, 30, vocabulary=400), MARKERS[doc_id % 4].upper() + "!"]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    label_rows = [
        (n, 10 * (rng.randrange(4) if rng.random() < 0.05 else n % 4))
        for n in range(600)
    ]
    edge_case_rows = [(None, 30), (1, None), (2, 0), (10**9, 70)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*map(graded, range(600)), graded(7)]), "grade", "word"
    )
    return fit_severity(
        docs_df, make_labels_df(spark, label_rows + edge_case_rows), max_examples=500
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 0.7, 2.5])
    features = rng.random((40_000, 4)) < 0.3
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=40_000))
    fitted_params = fit_cumulative_link(*np.nonzero(features), levels, penalty=0.0)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def reference_probabilities(margin, thresholds):
    cumulative_probs = [
        0,
        *(1 / (1 + math.exp(margin - threshold)) for threshold in thresholds),
        1,
    ]
    return np.diff(cumulative_probs)


def test_fit_maximizes_reference_penalized_likelihood():
    rng = np.random.default_rng(1)
    features = rng.random((200, 3)) < 0.4
    levels = np.searchsorted([0, 1.5], features @ [2, -1, 1] + rng.logistic(size=200))

    def objective(params):
        weights, thresholds = params[:3], params[3:]
        likelihoods = (
            reference_probabilities(sum(weights[x]), thresholds)[y]
            for x, y in zip(features, levels)
        )
        return sum(map(math.log, likelihoods)) - 0.5 * sum(weights**2) / 2

    fitted_params = np.concatenate(
        fit_cumulative_link(*np.nonzero(features), levels, penalty=0.5)
    )
    steps = 1e-3 * np.vstack([np.eye(5), -np.eye(5)])
    assert all(
        objective(fitted_params + step) < objective(fitted_params) for step in steps
    )


def test_scores_match_reference_implementation(spark, model):
    weight_by_fingerprint = dict(zip(model.words.view(np.uint64), model.weights))
    weights = dict(
        zip(
            MARKERS[1:],
            map(
                weight_by_fingerprint.get, split_words(pa.array(MARKERS)).fingerprints()
            ),
        )
    )
    texts = [
        "",
        "w1",
        "grumble",
        "snarl snarl w2",
        "grumble roar",
        "grumble snarl roar",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        margin = sum(weights.get(word, 0) for word in set(text.split()))
        grade_probs = reference_probabilities(margin, model.thresholds)
        median_grade = int(model.grades[np.argmax(grade_probs.cumsum() >= 0.5)])
        toxic_prob = 1 - float(grade_probs[0])
        expected.append(
            (
                doc_id,
                float(grade_probs @ model.grades),
                median_grade,
                toxic_prob,
                toxic_prob > 0.5,
            )
        )
    assert_rows_equal(model.score(make_documents_df(spark, enumerate(texts))), expected)


def test_predicts_grade_and_severity_for_held_out_texts(spark, model):
    assert len(model.words) == 3 and model.grades.tolist() == [0, 10, 20, 30]
    for row in model.score(
        make_documents_df(spark, map(graded, range(1000, 1100)))
    ).collect():
        assert row.grade == 10 * (row.doc_id % 4) and row.toxic == (row.grade > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=2)


def test_remove_toxic_keeps_edge_cases_and_detects_trailing_toxic_word(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (1, "fine"), (1, "fine")]
    toxic_rows = [(None, "roar"), (99, "la " * 1_000_000 + "snarl")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + toxic_rows), "toxic", "scores"
    )
    filtered_df = model.remove_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df["doc_id", "text"], clean_rows)
    assert model.score(docs_df).count() == len(clean_rows + toxic_rows)


def test_mislabeled_near_duplicates_add_no_features(spark):
    near_duplicates = [
        (n, " ".join(replace_random_words(random_words(-1, 100), n, n % 2)))
        for n in range(1000, 1300)
    ]
    label_rows = [(n, n % 4) for n in range(400)] + [(n, 3) for n, _ in near_duplicates]
    docs_df = make_documents_df(spark, [*map(graded, range(400)), *near_duplicates])
    assert len(fit_severity(docs_df, make_labels_df(spark, label_rows)).words) == 3


def test_fit_does_not_cap_number_of_predictive_words(spark):
    # 1,200 synthetic insults, in 20 groups of 60.
    insults = [[f"snarl{group}x{n}" for n in range(60)] for group in range(20)]
    toxic_word_lists = [
        random.Random(n).sample(insults[n % 20], 60) for n in range(500)
    ]
    texts = map(" ".join, toxic_word_lists + [random_words(n, 30) for n in range(500)])
    labels_df = make_labels_df(spark, [(n, int(n < 500)) for n in range(1_000)])
    model = fit_severity(make_documents_df(spark, enumerate(texts)), labels_df)
    assert np.count_nonzero(model.weights > 0) == 1_200
    assert model.remove_toxic(
        make_documents_df(spark, enumerate(map(" ".join, insults)))
    ).isEmpty()


@pytest.mark.parametrize(
    ("rows", "severity"), [([], 0), ([(1, 2)], 2), ([(1, 0), (2, 1)], 0.5)]
)
def test_flags_no_documents_with_insufficient_labels(spark, rows, severity):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    scores = fit_severity(docs_df, make_labels_df(spark, rows)).score(docs_df).collect()
    assert [(row.expected_severity, row.toxic) for row in scores] == [
        (severity, False)
    ] * 2


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_severity(empty_df, make_labels_df(spark, [(1, 0), (2, 1)]))
        .score(empty_df)
        .collect()
        == []
    )

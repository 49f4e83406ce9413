"""Tests for the classifiers and their explanations on small datasets with known results."""

import itertools
import math
from dataclasses import asdict
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier

from holdfast import Settings
from holdfast.columns import CUSTOMER, MONTH, PREPARED_FEATURES
from holdfast.ml.pipelines import MODELS, build_pipeline
from tests.support import assert_rows_equal, parse_date

FEATURES = ["a", "b", "gappy", "constant"]


def make_churn_dataset(size: int, seed: int) -> pd.DataFrame:
    """Generate data where churn rises with `a`, the `a * b` interaction and missing `gappy`."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"a": rng.normal(size=size), "b": rng.normal(size=size)})
    pdf["gappy"] = rng.choice([np.nan, -1.0, 0.0, 1.0], size)
    pdf["constant"] = 1.0
    odds = np.exp(-2.5 + 1.5 * pdf.a + pdf.a * pdf.b + 2.5 * pdf.gappy.isna())
    pdf["label"] = (rng.random(size) < odds / (1 + odds)).astype("int32")
    return add_key_columns(pdf)


def add_key_columns(pdf: pd.DataFrame) -> pd.DataFrame:
    key_columns = {
        CUSTOMER: [f"c{i:05d}" for i in range(len(pdf))],
        MONTH: parse_date("2024-01-01"),
    }
    return pdf.assign(**key_columns)


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def predict_scores(spark, model, pdf: pd.DataFrame) -> np.ndarray:
    scored_df = model.transform(to_spark_df(spark, pdf)).select(CUSTOMER, "score")
    return np.array([score for _, score in sorted(scored_df.collect())])


def build_classifier(model_name: str, **settings):
    return build_pipeline(model_name, Settings(**settings)).getStages()[-1]


def test_models_use_documented_hyperparameters():
    common_params = {"features": PREPARED_FEATURES, "training_tasks": 0}
    tree_params = common_params | {
        "max_trees": 300,
        "learning_rate": 0.05,
        "max_bins": 255,
        "seed": 42,
    }
    tree_params |= {"holdout_share": 0.1, "min_leaf_rows": 1, "min_child_weight": 0}
    assert [asdict(build_classifier(model)) for model in MODELS] == [
        tree_params
        | {"max_depth": 6, "min_leaf_rows": 50, "churn_weight": None, "patience": 20},
        tree_params
        | {"max_depth": 5, "min_child_weight": 50, "churn_weight": 7, "patience": None},
        common_params | {"loss_weight": 0.1, "max_iterations": 1_000},
    ]
    assert build_classifier("logistic", training_tasks=9).training_tasks == 9


@pytest.mark.parametrize(
    ("model", "size", "weights", "depth", "leaf_rows", "leaf_share"),
    [
        ("boosted", 1_000, (1 / 1.8, 5), 6, 50, 0),
        ("shallow_boosted", 1_000, (1, 7), 5, 1, 200 / 1_600),
        ("shallow_boosted", 200, (1, 7), 0, 1, 0),
    ],
)
def test_hyperparameters_are_passed_to_mllib(
    spark, monkeypatch, model, size, weights, depth, leaf_rows, leaf_share
):
    fit_calls, mock_model = [], Mock(getNumTrees=300)
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *args: fit_calls.append(args) or mock_model
    )
    pdf = pd.DataFrame(dict.fromkeys(PREPARED_FEATURES, np.zeros(size)))
    pdf = add_key_columns(pdf.assign(label=(np.arange(size) % 10 == 0).astype("int32")))
    build_classifier(model, max_bins=100, training_tasks=3).fit(to_spark_df(spark, pdf))
    ((estimator, training_df),) = fit_calls
    expected = {
        "maxIter": 300,
        "stepSize": 0.05,
        "maxBins": 100,
        "maxDepth": depth,
        "seed": 42,
    }
    expected |= {
        "minInstancesPerNode": leaf_rows,
        "minWeightFractionPerNode": leaf_share,
    }
    assert {name: estimator.getOrDefault(name) for name in expected} == expected
    assert training_df.rdd.getNumPartitions() == 3
    assert_rows_equal(
        training_df["label", "weight"].distinct(), enumerate(map(float, weights))
    )


def compute_expected_tree_output(
    node, row: list[float], known_features: set[int]
) -> float:
    """Return a tree's expected output conditioned on a subset of features."""
    if isinstance(node, float):
        return node
    left, right = (
        compute_expected_tree_output(child, row, known_features)
        for child in (node.left, node.right)
    )
    if node.feature in known_features:
        return left if row[node.slot] <= node.threshold else right
    return node.left_share * left + (1 - node.left_share) * right

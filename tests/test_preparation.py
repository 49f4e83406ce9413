"""Tests for preprocessing steps: fitted parameters, handling of unseen values and persistence."""

import decimal
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from holdfast.ml.encoders import MeanEncoder, RareLabelEncoder, WoeEncoder
from holdfast.ml.scalers import MedianImputer, Standardizer, Winsorizer
from holdfast.ml.steps import FittedStep
from holdfast.operators.frames import create_small_table
from holdfast.plans.preparation import queries


def make_category_df(spark, rows):
    return create_small_table(spark, rows, "kind string, label int")


def transform_values(spark, fitted_step, column: str, data_type: str, values) -> list:
    df = create_small_table(spark, enumerate(values), f"i int, {column} {data_type}")
    return [row[column] for row in sorted(fitted_step.transform(df).collect())]


def numbers(spark, values):
    return create_small_table(spark, zip(values), "x double")


def test_rare_categories_are_grouped_only_above_cardinality_threshold(spark):
    base_categories = ["a"] * 94 + ["b", "b", "c", "d", "e"]
    test_values = ["a", "b", "c", "unseen", None]
    for categories, expected in (
        (base_categories, ["a", "b", "c", "Rare", None]),
        (base_categories + ["f"], ["a", "b", "Rare", "Rare", None]),
    ):
        fitted_step = RareLabelEncoder(["kind"]).fit(
            make_category_df(spark, [(category, 0) for category in categories])
        )
        assert (
            transform_values(spark, fitted_step, "kind", "string", test_values)
            == expected
        )


def test_encoders_handle_single_class_and_unseen_categories(spark):
    train_df = make_category_df(
        spark, [("mixed", 1), ("mixed", 0), ("mixed", 0), ("pure", 1)]
    )
    test_values = ["mixed", "pure", "unseen"]
    mean_encoded = transform_values(
        spark, MeanEncoder(["kind"]).fit(train_df), "kind", "string", test_values
    )
    assert mean_encoded == [1 / 3, 1.0, None]
    woe_encoded = transform_values(
        spark, WoeEncoder(["kind"]).fit(train_df), "kind", "string", test_values
    )
    assert woe_encoded == pytest.approx([math.log(0.5), math.log(2), 0.0])
    single_class_encoder = WoeEncoder(["kind"]).fit(train_df.where("label = 1"))
    assert (
        transform_values(spark, single_class_encoder, "kind", "string", test_values)
        == [0.0] * 3
    )


def test_exceeding_max_categories_raises_instead_of_truncating(spark):
    train_df = make_category_df(spark, [("a", 0), ("b", 1), ("c", 0)])
    with pytest.raises(ValueError, match="RareLabelEncoder"):
        MeanEncoder(["kind"], max_categories=2).fit(train_df)
    assert len(MeanEncoder(["kind"], max_categories=3).fit(train_df).codes["kind"]) == 3


@pytest.mark.parametrize(
    ("step", "training", "expected"),
    [
        (Winsorizer, [1.0, 2.0, 3.0, 4.0, 5.0], [-4.0, 10.0, None]),
        (Winsorizer, [0.0] * 9 + [5.0], [-99.0, 99.0, None]),
        (Winsorizer, [None], [-99.0, 99.0, None]),
        (MedianImputer, [1.0, 2.0, 3.0, 10.0, None], [-99.0, 99.0, 2.5]),
        (MedianImputer, [None], [-99.0, 99.0, None]),
        (Standardizer, [-1.0, 3.0, None], [-50.0, 49.0, None]),
        (Standardizer, [0.1] * 3, [-99.1, 98.9, None]),
        (Standardizer, [None], [None, None, None]),
    ],
)
def test_numeric_steps(spark, step, training, expected):
    fitted_step = step(["x"]).fit(numbers(spark, training))
    assert transform_values(
        spark, fitted_step, "x", "double", [-99.0, 99.0, None]
    ) == pytest.approx(expected)


def power_transform(x, power):
    """Apply the reference Yeo-Johnson formula to a float or Decimal."""
    log = (lambda value: value.ln()) if isinstance(x, decimal.Decimal) else math.log
    if x >= 0:
        return log(x + 1) if power == 0 else ((x + 1) ** power - 1) / power
    return -log(1 - x) if power == 2 else -((1 - x) ** (2 - power) - 1) / (2 - power)


def compute_log_likelihood(values: pd.Series, power: float) -> float:
    """Compute the Yeo-Johnson log-likelihood.

    Uses high precision to avoid overflow and catastrophic cancellation at extreme powers.
    """
    with decimal.localcontext(prec=70):
        power = decimal.Decimal(power)
        value_counts = [
            (decimal.Decimal(x), int(n)) for x, n in values.value_counts().items()
        ]
        total_count = sum(n for _, n in value_counts)
        if min(values) >= 0 and power != 0:
            transformed = [((x + 1) ** power / power, n) for x, n in value_counts]
        else:
            transformed = [(power_transform(x, power), n) for x, n in value_counts]
        mean = sum(t * n for t, n in transformed) / total_count
        variance = sum((t - mean) ** 2 * n for t, n in transformed) / total_count
        jacobian = sum((abs(x) + 1).ln().copy_sign(x) * n for x, n in value_counts)
        return float(-total_count * variance.ln() / 2 + (power - 1) * jacobian)


def assert_best_power(
    values: pd.Series, n: int, power: float, log_likelihood: float | None
) -> None:
    """Assert that `power` maximizes the log-likelihood.

    The log-likelihood is concave, so checking neighbouring powers at several step sizes is
    enough to confirm a global maximum.
    """
    values = values.dropna().astype(float)
    assert n == len(values)
    if values.nunique() < 2:
        assert (power, log_likelihood) == (1.0, None)
        return
    assert log_likelihood == pytest.approx(
        compute_log_likelihood(values, power), rel=1e-8, abs=1e-6
    )
    for step in (-1, -1e-2, -1e-3, -1e-4, 1e-4, 1e-3, 1e-2, 1):
        if abs(power + step) <= 100:
            assert (
                compute_log_likelihood(values, power + step) <= log_likelihood + n / 1e6
            )


def test_query_saves_fitted_state_for_new_rows(spark, awkward_dir, tmp_path):
    encoded_df = queries.mean_encode(spark, awkward_dir, str(tmp_path))
    new_df = create_small_table(
        spark,
        [("a package never seen", "ooc", "legacy", "Retail")],
        "crm_package_name string, contract_status_risk string, "
        "technology_group string, sales_channel_group string",
    )
    row = FittedStep.load(str(tmp_path / "preparation")).transform(new_df).first()
    assert row.technology_group in {
        encoded_row.technology_group for encoded_row in encoded_df.collect()
    }

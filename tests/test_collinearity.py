"""Tests for correlation matrices of wide tables."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdfast.operators.collinearity import compute_correlation_matrix


def test_feature_ranges_use_single_narrow_aggregation(spark, executed_plans):
    pdf = pd.DataFrame(np.random.default_rng(1).normal(size=(30, 12))).add_prefix("x")
    pdf.loc[::4, "x3"] = np.nan
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    expected = pdf.fillna(pdf.median()).corr().abs()
    for feature_a, feature_b, correlation in compute_correlation_matrix(
        df, list(pdf)
    ).collect():
        assert correlation == pytest.approx(expected[feature_a][feature_b])
    assert "".join(executed_plans).count("partial_avg(") == 1

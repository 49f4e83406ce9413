"""Tests that drift is computed at rounded precision without rounding every value."""

import math

import numpy as np
import pyarrow as pa

from holdfast.columns import MONTH
from holdfast.operators import quantiles
from holdfast.operators.drift import compute_psi
from holdfast.operators.frames import create_small_table
from tests.support import assert_rows_equal, parse_date


def test_psi_rounds_only_bin_edges_and_values_just_above_them(spark, executed_plans):
    baseline_month = parse_date("2024-01-01")
    current_month = parse_date("2024-06-01")
    rows = [(baseline_month, True, 0.9999996, None)] * 4
    rows += [(current_month, False, x, x) for x in (1.0, 1.0000004, 1.0000005, None)]
    inputs_df = create_small_table(
        spark, rows, f"{MONTH} date, is_clean boolean, x double, new double"
    )

    def reference_psi(*bin_counts: tuple[int, int]) -> float:
        total = 4 + len(bin_counts) / 2
        return sum(
            (q - p) / total * math.log((q + 0.5) / (p + 0.5)) for p, q in bin_counts
        )

    expected = [
        (current_month, "x", 4, reference_psi((4, 2), (0, 1), (0, 1)), 0.25, 0.0),
        (current_month, "new", 4, reference_psi((0, 3), (4, 1)), 0.25, 1.0),
    ]
    assert_rows_equal(compute_psi(inputs_df, [], ["x", "new"]), expected)
    (sketch_plan,) = (plan for plan in executed_plans if "kll_sketch_agg" in plan)
    assert "round(" not in sketch_plan and "stack(" not in sketch_plan


def test_pre_aggregated_columns_yield_exact_quantiles(spark, monkeypatch):
    rng = np.random.default_rng(1)
    columns = {
        "smooth": rng.normal(size=9_000),
        "tied": rng.poisson(0.7, 9_000),
        "wild": rng.choice([-np.inf, np.inf, np.nan, -0.0, *rng.normal(size=9)], 9_000),
        "sparse": np.where(rng.random(9_000) < 0.01, rng.normal(size=9_000), np.nan),
    }
    df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "double(NULL) AS empty"
    )
    monkeypatch.setattr(quantiles, "_WORTH_CONDENSING", 0)
    probabilities = {"least": 0.0, **quantiles.QUARTILES, "most": 1.0}
    actual = quantiles.collect_column_quantiles(
        df.repartition(3), df.columns, probabilities
    )
    finite_values = {
        name: values[np.isfinite(values)] for name, values in columns.items()
    }
    expected = [
        (name, len(values), *np.quantile(values, [*probabilities.values()]).tolist())
        for name, values in finite_values.items()
    ]
    assert_rows_equal(actual.values(), expected)

"""Tests for distributed ranking, quantiles, joins and sampling against single-node references."""

import itertools
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdfast.columns import MEASURES
from holdfast.operators import joins, ranking
from holdfast.operators.frames import create_small_table, with_bucket
from holdfast.operators.quantiles import approx_quartiles, exact_quantiles
from holdfast.operators.sampling import seeded_sample
from holdfast.plans.preparation import queries as preparation_queries
from tests.support import assert_rows_equal, get_physical_plan, run_reference_query

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return (group, score, id, count) rows heavily skewed toward one group and one score."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["big"] * 8 + ["small", None]),
            rng.choice([0.5, rng.random()]),
            row_id,
            rng.randrange(5),
        )
        for row_id in range(2_000)
    ]


def collect_sorted_groups(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), -row[1], row[2]))
    return [
        list(group) for _, group in itertools.groupby(sorted_rows, lambda row: row[0])
    ]


@pytest.mark.parametrize("largest_group", [None, 2_000])
def test_running_totals(spark, lopsided, largest_group):
    df = create_small_table(spark, lopsided, "g string, score double, id int, n bigint")
    expected = [
        (*row, running_total, sum(member[3] for member in group))
        for group in collect_sorted_groups(lopsided)
        for row, running_total in zip(
            group, itertools.accumulate(member[3] for member in group)
        )
    ]
    totals_df = ranking.with_running_totals(
        df, ["g"], ["score DESC", "id"], ["n"], largest_group
    )
    assert_rows_equal(totals_df, expected)


def get_max_partition_size(df) -> int:
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(size for _, size in partition_sizes)


def test_running_totals_distribute_skewed_group_across_partitions(spark, lopsided):
    df = create_small_table(spark, lopsided, "g string, score double, id int, n bigint")
    totals_df = ranking.with_running_totals(df, ["g"], ["score DESC", "id"], ["n"])
    assert get_max_partition_size(totals_df.where("n_so_far >= 0")) < len(lopsided) / 3
    assert get_physical_plan(totals_df).count("Exchange") == 3


def test_row_numbers_distribute_skewed_group_and_score_across_partitions(
    spark, lopsided
):
    df = create_small_table(spark, lopsided, "g string, score double, id int, n bigint")
    numbered_df = ranking.with_row_numbers(df, ["g"], ["score DESC", "id"])
    expected = [
        (*row, row_number, len(group))
        for group in collect_sorted_groups(lopsided)
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows_equal(numbered_df, expected)
    assert get_max_partition_size(numbered_df) < len(lopsided) / 3


@pytest.fixture(scope="module")
def shapes() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(2)
    return {
        "smooth": rng.lognormal(size=30_001),
        "sorted": np.arange(20_000.0),
        "mostly zero": np.where(rng.random(9_000) < 0.74, 0, rng.normal(size=9_000)),
        "two clumps": np.repeat([-1e300, 1e300], 3_000),
        "just past tiny": rng.normal(size=2_000),
        "just tiny": rng.normal(size=1_999),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }


@pytest.mark.parametrize("rows_for_one_task", [0, ranking.ROWS_FOR_ONE_TASK])
def test_exact_quantiles(spark, shapes, monkeypatch, rows_for_one_task):
    monkeypatch.setattr(ranking, "ROWS_FOR_ONE_TASK", rows_for_one_task)
    rows = [
        (name, value) for name, values in shapes.items() for value in values.tolist()
    ]
    df = create_small_table(
        spark, [*rows, ("smooth", None), ("void", None)], "g string, value double"
    )
    probabilities = {
        "low": 0.0,
        "q1": 0.25,
        "q2": 0.5,
        "near": 0.501,
        "q3": 0.75,
        "high": 1.0,
    }
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in shapes.items()
    ]
    assert_rows_equal(
        exact_quantiles(df.repartition(23), ["g"], probabilities), expected
    )


def assert_near_quartiles(estimates_df, pdf: pd.DataFrame) -> None:
    rows = estimates_df.collect()
    assert sorted(row.feature for row in rows) == sorted(pdf.columns)
    for feature, n, *quartiles in rows:
        values = pdf[feature].dropna().to_numpy(float)
        assert n == len(values)
        if not n:
            assert quartiles == [None] * 3
            continue
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            tolerance = 1e-9 * max(abs(estimate), 1)
            assert (values < estimate - tolerance).sum() <= (p + 0.001) * n + 1
            assert (values <= estimate + tolerance).sum() >= (p - 0.001) * n - 1


def test_approximate_quartiles(spark, shapes):
    pdf = pd.DataFrame(
        {name: pd.Series(values) for name, values in shapes.items() if name}
    )
    pdf["void"] = np.nan
    wide_df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(23)
    assert_near_quartiles(approx_quartiles(wide_df, list(pdf.columns)), pdf)


def test_approximate_feature_quartiles_match_training_data(spark, awkward_dir):
    training_pdf = run_reference_query("model_inputs", awkward_dir).query("is_clean")
    estimates_df = preparation_queries.approx_feature_quartiles(spark, awkward_dir)
    assert_near_quartiles(estimates_df, training_pdf[MEASURES])


def test_skewed_join_matches_regular_join(spark):
    join_keys = ["hot"] * 300 + ["hot stranger"] * 200 + [None] * 100 + [*"aabbcdefg"]
    skewed_df = create_small_table(spark, enumerate(join_keys), "id int, name string")
    lookup_df = create_small_table(
        spark, [("hot", 1), ("a", 2), ("g", 3), (None, 4)], "name string, n int"
    )
    for num_hot_keys in (1, 4, 100):
        assert_rows_equal(
            joins.join_skewed(skewed_df, lookup_df, "name", num_hot_keys),
            skewed_df.join(lookup_df, "name"),
        )


def test_only_small_tables_are_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for size, should_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(20).join(
            joins.broadcast_if_small(spark.range(size)), "id"
        )
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == should_broadcast
        assert joined_df.count() == size


def test_bucket_index_counts_edges_at_or_below_value(spark):
    expected = [
        (-1.0, 0),
        (0.0, 1),
        (-0.0, 1),
        (0.49, 1),
        (0.5, 2),
        (9.0, 2),
        (None, None),
    ]
    df = create_small_table(spark, (row[:1] for row in expected), "x double")
    assert_rows_equal(with_bucket(df, "x", [0.0, 0.5], "bucket"), expected)


def test_seeded_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    df = spark.range(50_000)

    def sample_ids(population_df, size, seed):
        return sorted(
            row.id for row in seeded_sample(population_df, size, seed, ["id"]).collect()
        )

    sample = sample_ids(df, 2_000, 1)
    assert len(set(sample)) == len(sample) == 2_000
    assert np.abs(np.bincount(np.array(sample) // 5_000) - 200).max() < 5 * 180**0.5
    assert sample_ids(df.repartition(7), 2_000, 1) == sample
    assert len(set(sample_ids(df, 2_000, 2)) & set(sample)) < 200
    assert sample_ids(spark.range(10), 2_000, 1) == list(range(10))

"""Quantiles for groups that are too large for a single task.

Spark's exact `percentile` collects all of a group's distinct values in one task. This module first
uses a sketch to bracket each requested quantile with a lower and upper bound. A second scan keeps
the few values inside the brackets and only counts those outside, which is enough to select the
exact order statistics.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from holdfast.functions.numeric import is_finite
from holdfast.functions.sql import array, literal
from holdfast.operators.condensing import compress_outside_brackets
from holdfast.operators.frames import (
    aggregate,
    melt,
    melt_indexed,
    with_columns,
    fill_missing_keys,
)
from holdfast.operators.joins import broadcast_if_small, join_null_safe
from holdfast.operators.ranking import with_running_totals
from holdfast.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}

# At this size, a KLL sketch's rank error exceeds 0.0015 * n with probability 1%, and exceeds the
# margin with probability below 1e-15. Even then, the query fails instead of returning a wrong
# result. The margin also covers the adjacent value needed for interpolation, except in small
# groups, which keep every value.
_SKETCH_SIZE = 2_000
_BRACKET_MARGIN = 0.005
_SMALL_GROUP_THRESHOLD = 2_000

# Below this group size, Python worker startup costs more than compression saves.
_WORTH_CONDENSING = 200_000


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    also: Sequence[str] = (),
    interpolate: bool = True,
    compress: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute the value count `n` and the named exact quantiles for each group that has values.

    `df` must have a `value` column; only finite values are used. It is scanned twice, so it should
    be stored or materialized. `also` lists additional aggregates for the first scan. Quantiles are
    linearly interpolated by default. If `interpolate` is false, quantile p is the value at 1-based
    position ceil(p * n).

    `compress` optionally replaces the second scan for large groups. It takes each group's brackets
    and returns the values in the output format of `compress_outside_brackets`.
    """
    finite_df = df.filter(is_finite("value")).selectExpr(*by, "double(value) AS value")
    rank_bounds = [
        (p - _BRACKET_MARGIN, p + _BRACKET_MARGIN) for p in probabilities.values()
    ]
    clamped_ranks = [
        min(max(rank, 0.0), 1.0) for bounds in rank_bounds for rank in bounds
    ]
    sketch_expr = f"kll_sketch_agg_double(value, {_SKETCH_SIZE})"
    edges_expr = f"kll_sketch_get_quantile_double({sketch_expr}, {array(clamped_ranks)}) AS edges"
    groups_df = materialize(
        aggregate(finite_df, by, "count(*) AS n", *also, edges_expr)
    )
    group_count, max_group_size = groups_df.selectExpr(
        "count(*)", "coalesce(max(n), 0)"
    ).first()

    brackets = [
        (
            f"edges[{2 * i}]" if low > 0 else literal(-math.inf),
            f"edges[{2 * i + 1}]" if high < 1 else literal(math.inf),
        )
        for i, (low, high) in enumerate(rank_bounds)
    ]
    in_bracket_expr = " OR ".join(
        f"value BETWEEN {low} AND {high}" for low, high in brackets
    )
    gap_expr = " + ".join(f"int(value > {high})" for _, high in brackets)
    if compress and max_group_size >= _WORTH_CONDENSING:
        bound_pairs = ", ".join(f"array({low}, {high})" for low, high in brackets)
        brackets_expr = f"IF(n < {_SMALL_GROUP_THRESHOLD}, array({array([-math.inf, math.inf])}), array({bound_pairs}))"
        weighted_df = compress(
            groups_df.selectExpr(*by, f"{brackets_expr} AS brackets")
        )
    else:
        weighted_df = finite_df.selectExpr("*", "1L AS copies")
    buckets_df = aggregate(
        join_null_safe(weighted_df, broadcast_if_small(groups_df, group_count), by),
        [
            *by,
            f"IF(n < {_SMALL_GROUP_THRESHOLD} OR {in_bracket_expr}, value, NULL) AS kept",
            f"{gap_expr} AS gap",
        ],
        "sum(copies) AS size",
        "min(value) AS lowest",
    )
    max_buckets = _SMALL_GROUP_THRESHOLD + int(
        max_group_size * len(brackets) * 3 * _BRACKET_MARGIN
    )
    ranked_df = with_running_totals(
        buckets_df, by, ["lowest"], ["size"], largest_group=max_buckets
    )
    build_expr = _interpolated_quantile_expr if interpolate else _nearest_rank_expr
    quantile_exprs = (f"{build_expr(p)} AS {name}" for name, p in probabilities.items())
    summary_df = broadcast_if_small(groups_df.drop("edges"), group_count)
    return join_null_safe(summary_df, aggregate(ranked_df, by, *quantile_exprs), by)


def _value_at_expr(position: str) -> str:
    return f"""max(IF({position} BETWEEN size_so_far - size AND size_so_far - 1,
                      coalesce(kept, raise_error('A quantile fell outside its bracket')), NULL))"""


def _nearest_rank_expr(probability: float) -> str:
    # Use integer arithmetic, because a floating-point product can slightly exceed the true position.
    fraction = Fraction(str(probability))
    return _value_at_expr(
        f"greatest({fraction.numerator} * size_total - 1, 0) div {fraction.denominator}"
    )


def _interpolated_quantile_expr(probability: float) -> str:
    position = f"{literal(probability)} * (size_total - 1)"
    lower = _value_at_expr(f"floor({position})")
    upper = _value_at_expr(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def collect_column_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    interpolate: bool = True,
) -> dict[str, Row]:
    """Collect exact quantiles to the driver, as one Row per column that has finite values."""
    values_df = melt_indexed(table, columns)

    def compress(brackets_df: DataFrame) -> DataFrame:
        return compress_outside_brackets(
            table, columns, dict(brackets_df.collect())
        ).filter(is_finite("value"))

    quantiles_df = exact_quantiles(
        values_df, ["feature"], probabilities, (), interpolate, compress
    )
    named_df = with_columns(quantiles_df, {"feature": f"{array(columns)}[feature]"})
    return {row.feature: row for row in named_df.collect()}


def approx_quartiles(
    table: DataFrame, columns: Sequence[str], accuracy: int = 4_000
) -> DataFrame:
    """Compute each column's count and quartiles in one scan, with rank error <= n / `accuracy`."""
    sketch_expr = (
        f"percentile_approx(value, {array(QUARTILES.values())}, {accuracy}) AS q"
    )
    values_df = melt(table, columns).filter(is_finite("value"))
    quartiles_df = aggregate(values_df, ["feature"], "count(*) AS n", sketch_expr)
    return fill_missing_keys(quartiles_df, "feature", columns).selectExpr(
        "feature",
        "coalesce(n, 0) AS n",
        *(f"q[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
    )

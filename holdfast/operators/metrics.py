"""Ranking metrics: ROC and precision-recall curves, ROC AUC and average precision.

Predictions have a `score` and a 0/1 `label`. They are first aggregated to one row per distinct
score, so tied scores add no cost regardless of how many rows share them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.columns import MONTH
from holdfast.functions.sql import literal
from holdfast.operators.frames import aggregate
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.ranking import with_running_totals
from holdfast.scratch import materialize

PER_MODEL = ("model",)

_STAYERS = "(n - churners)"
_CUMULATIVE_STAYERS = "(n_so_far - churners_so_far)"
_STAYERS_TOTAL = "(n_total - churners_total)"

# Count pairs as decimals so sums are exact in any order and avoid 64-bit overflow.
_PAIRS = f"(2D * sum(churners) * sum{_STAYERS})"
_CONCORDANT_PAIRS = f"CAST(churners AS DECIMAL(17, 0)) * (2 * ({_STAYERS_TOTAL} - {_CUMULATIVE_STAYERS}) + {_STAYERS})"
_ROC_AUC = f"try_divide(double(sum({_CONCORDANT_PAIRS})), {_PAIRS})"
_PRECISION = "(churners_so_far / n_so_far)"


def count_by_score(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows (`n`) and `churners` per group and distinct score."""
    return aggregate(
        predictions, [*by, "score"], "count(*) AS n", "sum(label) AS churners"
    )


def with_cumulative_counts(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative row and churner counts to `count_by_score` output, by descending score."""
    return with_running_totals(score_counts, by, ["score DESC"], ["n", "churners"])


def rank_scores(predictions: DataFrame, by: Sequence[str] = PER_MODEL) -> DataFrame:
    """Build the cumulative counts per score from which curves and ranking metrics are derived."""
    return with_cumulative_counts(count_by_score(predictions, by), by)


def with_placements(ranked: DataFrame) -> DataFrame:
    """Add the share of stayers below and churners above each score, counting ties as half."""
    stayers_below = f"{_STAYERS_TOTAL} - {_CUMULATIVE_STAYERS} + {_STAYERS} / 2"
    return ranked.selectExpr(
        "*",
        f"try_divide({stayers_below}, {_STAYERS_TOTAL}) AS churner_placement",
        "try_divide(churners_so_far - churners / 2, churners_total) AS stayer_placement",
    )


def _mean_over_churners_expr(value_expr: str) -> str:
    return f"try_divide(sum(churners * {value_expr}), sum(churners))"


def compute_ranking_metrics(
    ranked: DataFrame, by: Sequence[str] = PER_MODEL, extra_aggs: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC AUC (ties count as half) and uninterpolated average precision per group.

    `extra_aggs` lists additional aggregate expressions to evaluate over the same rows.
    """
    return aggregate(
        ranked,
        by,
        "sum(n) AS n",
        "sum(churners) AS churners",
        f"{_ROC_AUC} AS roc_auc",
        f"{_mean_over_churners_expr(_PRECISION)} AS average_precision",
        *extra_aggs,
    )


def compute_monthly_metrics(predictions: DataFrame) -> DataFrame:
    """Compute row counts, churn rate and ranking metrics per model and month."""
    by = ["model", MONTH]
    return compute_ranking_metrics(rank_scores(predictions, by), by).selectExpr(
        *by,
        "n",
        "churners",
        "churners / n AS churn_rate",
        "roc_auc",
        "average_precision",
    )


def summarize_monthly_metrics(monthly_metrics: DataFrame) -> DataFrame:
    """Compute the unweighted mean and sample standard deviation of each model's monthly metrics."""
    return aggregate(
        monthly_metrics,
        PER_MODEL,
        "count(*) AS n_months",
        "avg(roc_auc) AS mean_roc_auc",
        "stddev_samp(roc_auc) AS std_roc_auc",
        "avg(average_precision) AS mean_average_precision",
        "stddev_samp(average_precision) AS std_average_precision",
    )


def compute_roc_curve(ranked: DataFrame, by: Sequence[str] = PER_MODEL) -> DataFrame:
    """Return the ROC curve as the origin followed by one point per distinct score."""
    point = (
        "named_struct('flagged', n_so_far, 'threshold', score, 'hits', churners_so_far)"
    )
    origin = "named_struct('flagged', 0L, 'threshold', double(NULL), 'hits', 0L)"
    points = f"inline(IF(n_so_far = n, array({origin}, {point}), array({point})))"
    return ranked.selectExpr("*", points).selectExpr(
        *by,
        "flagged",
        "threshold",
        f"try_divide(flagged - hits, {_STAYERS_TOTAL}) AS fpr",
        "try_divide(hits, churners_total) AS tpr",
    )


def compute_pr_curve(ranked: DataFrame, by: Sequence[str] = PER_MODEL) -> DataFrame:
    """Return precision and recall at each distinct score, along with the base rate."""
    return ranked.selectExpr(
        *by,
        "score AS threshold",
        f"{_PRECISION} AS precision",
        "try_divide(churners_so_far, churners_total) AS recall",
        "churners_total / n_total AS base_rate",
    )


def compute_class_balance(predictions: DataFrame) -> DataFrame:
    """Return one row with each class's count and share, and the stayer-to-churner ratio."""
    counts = predictions.selectExpr(
        "count_if(label = 0) AS stayers", "count_if(label = 1) AS churners"
    )
    return counts.selectExpr(
        "*",
        "try_divide(stayers, stayers + churners) AS stay_share",
        "try_divide(churners, stayers + churners) AS churn_share",
        "try_divide(stayers, churners) AS imbalance_ratio",
    )


def approx_ranking_metrics(
    predictions: DataFrame,
    num_bins: int = 16_384,
    max_auc_error: float = 0.002,
    max_precision_error: float = 0.005,
) -> DataFrame:
    """Approximate each model's ROC AUC and average precision in one scan, with bounded error.

    Scores in [0, 1] are counted in equal-width bins to avoid a sort. Only the order within a bin
    is lost, and the bin counts bound the resulting error. A model whose error bounds exceed the
    tolerances falls back to the exact computation.
    """
    binned = aggregate(
        predictions,
        ["model", f"floor(score * {num_bins}) AS bin"],
        "count(*) AS n",
        "sum(label) AS churners",
        "min(score) < max(score) AS mixed",
    )
    ranked = with_running_totals(
        binned, PER_MODEL, ["bin DESC"], ["n", "churners"], num_bins + 1
    )
    # Precision at a churner is highest if the bin's stayers all rank below it, lowest if all above.
    best_case = f"try_divide(churners_so_far, n_so_far - {_STAYERS})"
    worst_case = "(churners_so_far - churners + 1) / (n_so_far - churners + 1)"
    upper_bound = f"IF(mixed, {best_case}, {_PRECISION})"
    lower_bound = f"IF(mixed, {worst_case}, {_PRECISION})"
    auc_error_bound = (
        f"try_divide(sum(IF(mixed, double(churners) * {_STAYERS}, 0)), {_PAIRS})"
    )
    precision_error_bound = _mean_over_churners_expr(
        f"({upper_bound} - {lower_bound}) / 2"
    )
    estimates = aggregate(
        ranked,
        PER_MODEL,
        "sum(n) AS n",
        "sum(churners) AS churners",
        f"{_ROC_AUC} AS roc_auc",
        f"{_mean_over_churners_expr(f'({upper_bound} + {lower_bound}) / 2')} AS average_precision",
        f"""coalesce({auc_error_bound} > {literal(max_auc_error)}
                     OR {precision_error_bound} > {literal(max_precision_error)}, false) AS in_doubt""",
    )
    estimates = materialize(estimates)
    valid_estimates = estimates.filter("NOT in_doubt").drop("in_doubt")
    fallback_models = estimates.filter("in_doubt").select("model")
    if fallback_models.isEmpty():
        return valid_estimates
    fallback_rows = predictions.join(
        broadcast_if_small(fallback_models), "model", "left_semi"
    )
    return valid_estimates.unionByName(
        compute_ranking_metrics(rank_scores(fallback_rows))
    )

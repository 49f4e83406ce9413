"""Pairwise ROC AUC comparison of models using DeLong's test, clustered by customer.

A customer is scored in many months, so those rows are not independent. Each row's influence on
the AUC difference is therefore summed per customer before squaring (Obuchowski, 1997).
"""

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER, GRAIN
from holdfast.operators import metrics
from holdfast.operators.frames import aggregate
from holdfast.operators.joins import broadcast_if_small, join_skewed
from holdfast.scratch import materialize, spool

_MODEL_PAIR_KEY = ["model_a", "model_b"]
_PAIR_SIDE_KEY = [*_MODEL_PAIR_KEY, "sign"]


def _pair_predictions(predictions: DataFrame) -> DataFrame:
    """Return two rows per model pair and shared snapshot, with `sign` 1 for a and -1 for b."""
    grouped = aggregate(
        predictions, [*GRAIN, "label"], "collect_list(struct(model, score)) AS all"
    )
    pairs = grouped.selectExpr("*", "explode(all) AS a").selectExpr(
        "*", "explode(all) AS b"
    )
    return pairs.filter("a.model < b.model").selectExpr(
        *("a.model AS model_a", "b.model AS model_b", CUSTOMER, "label"),
        "stack(2, 1, a.score + 0D, -1, b.score + 0D) AS (sign, score)",
    )


def compare_model_pairs(
    predictions: DataFrame, critical_value: float = 1.96
) -> DataFrame:
    """Compare the ROC AUCs of each pair of models on the snapshots that both scored.

    A difference is `significant` if its magnitude exceeds `critical_value` times `std_error`. The
    AUCs and standard error are null without both classes; the error is also null for one customer.
    """
    paired = spool(_pair_predictions(predictions))
    ranked = materialize(metrics.rank_scores(paired, _PAIR_SIDE_KEY))
    aucs = broadcast_if_small(
        metrics.compute_ranking_metrics(ranked, _PAIR_SIDE_KEY).select(
            *_PAIR_SIDE_KEY, "roc_auc"
        )
    )
    join_key_expr = f"struct({', '.join(_PAIR_SIDE_KEY)}, score) AS level"
    influences = metrics.with_placements(ranked.join(aucs, _PAIR_SIDE_KEY)).selectExpr(
        join_key_expr,
        "sign * try_divide(churner_placement - roc_auc, churners_total) AS of_churner",
        "sign * try_divide(stayer_placement - roc_auc, n_total - churners_total) AS of_stayer",
    )
    customer_influences = aggregate(
        join_skewed(
            paired.selectExpr(join_key_expr, CUSTOMER, "label"), influences, "level"
        ),
        [*(f"level.{name} AS {name}" for name in _MODEL_PAIR_KEY), CUSTOMER],
        "count_if(level.sign = 1) AS n",
        "sum(IF(label = 1, of_churner, of_stayer)) AS influence",
    )
    std_errors = aggregate(
        customer_influences,
        _MODEL_PAIR_KEY,
        "sum(n) AS n",
        "count(*) AS customers",
        "sqrt(try_divide(count(*), count(*) - 1) * sum(influence * influence)) AS std_error",
    )
    pair_aucs = aggregate(
        aucs,
        _MODEL_PAIR_KEY,
        "max(roc_auc) FILTER (WHERE sign = 1) AS auc_a",
        "max(roc_auc) FILTER (WHERE sign = -1) AS auc_b",
    )
    return std_errors.join(pair_aucs, _MODEL_PAIR_KEY).selectExpr(
        *(
            *_MODEL_PAIR_KEY,
            "n",
            "customers",
            "auc_a",
            "auc_b",
            "auc_a - auc_b AS auc_diff",
            "std_error",
        ),
        f"abs(auc_a - auc_b) > {critical_value}D * std_error AS significant",
    )

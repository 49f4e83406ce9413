"""Retention campaign targeting by save rate (the share of contacted churners retained)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER
from holdfast.functions.sql import array, literal
from holdfast.operators.frames import aggregate
from holdfast.settings import DEFAULTS, Settings

SAVE_PERCENTS = (15, 30, 100)


def build_campaign_plan(
    tiered_scores: DataFrame,
    threshold_sweep: DataFrame,
    save_percents: Sequence[int] = SAVE_PERCENTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the contact decision and each option's expected cost per customer and save rate.

    Each save rate uses the lowest-cost threshold in `threshold_sweep`, including the cost of
    customers who churn despite being contacted. Ties are broken by the lowest threshold.
    """
    fp_cost = settings.false_alarm_cost
    fn_cost = settings.missed_churner_cost
    scaled_cost_expr = f"100 * business_cost + {fn_cost}L * (100 - save_percent) * tp"
    best_thresholds = aggregate(
        threshold_sweep.selectExpr(
            "*", f"explode({array(save_percents)}) AS save_percent"
        ),
        ["save_percent"],
        f"min_by(threshold, struct({scaled_cost_expr}, threshold)) AS threshold",
    ).collect()
    stack_args = ", ".join(
        f"{pct}, {literal(threshold)}" for pct, threshold in best_thresholds
    )
    scenarios_expr = (
        f"stack({len(best_thresholds)}, {stack_args}) AS (save_percent, threshold)"
    )
    return tiered_scores.selectExpr("*", scenarios_expr).selectExpr(
        "save_percent",
        CUSTOMER,
        "churn_score",
        "calibrated_prob",
        "risk_tier",
        "threshold",
        "churn_score >= threshold AS contact",
        f"{fn_cost} * calibrated_prob AS cost_if_left",
        f"""{fp_cost} * (1 - calibrated_prob) + calibrated_prob * {fn_cost} * (100 - save_percent) / 100
            AS cost_if_contacted""",
    )

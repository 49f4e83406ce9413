"""Kaplan-Meier survival curves over customer tenure, with delayed entry and right censoring."""

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER, MONTH
from holdfast.operators.frames import aggregate
from holdfast.operators.ranking import with_running_totals
from holdfast.scratch import materialize
from holdfast.settings import DEFAULTS

OVERALL_GROUP = "All"
_MAX_TENURE = 2**63 - 1


def build_tenure_spells(
    clean_panel: DataFrame,
    first_ceases: DataFrame,
    group_col: str,
    horizon_days: int = DEFAULTS.horizon_days,
) -> DataFrame:
    """Return each customer's group, tenure at `entry` and `exit`, and churn indicator `left`.

    The entry tenure and group come from the customer's first clean snapshot with a valid tenure,
    after which tenure increases by one per day. Observation ends at their first cease date if their
    last clean snapshot is labelled 1. Otherwise it is censored at the end of that snapshot's horizon.
    """
    endpoints_df = aggregate(
        clean_panel,
        [CUSTOMER],
        f"min(struct({MONTH}, tenure_days, {group_col})) FILTER (WHERE tenure_days >= 0) AS first",
        f"max(struct({MONTH}, label)) AS last",
    )
    exit_date_expr = (
        f"IF(last.label = 1, first_cease_date, date_add(last.{MONTH}, {horizon_days}))"
    )
    exit_tenure_expr = (
        f"try_add(first.tenure_days, datediff({exit_date_expr}, first.{MONTH}))"
    )
    observed_df = endpoints_df.filter("first IS NOT NULL").join(
        first_ceases, CUSTOMER, "left"
    )
    return observed_df.selectExpr(
        CUSTOMER,
        f"first.{group_col}",
        "first.tenure_days AS entry",
        f"coalesce({exit_tenure_expr}, {_MAX_TENURE}) AS exit",
        "last.label = 1 AS left",
    )


def compute_survival_curves(spells: DataFrame, group_col: str) -> DataFrame:
    """Compute Kaplan-Meier curves for each group and for `OVERALL_GROUP`.

    Each curve has one row per tenure at which a customer churns. `at_risk` counts customers who
    entered before that tenure and had not exited before it. `survival` is the probability of
    staying beyond it. Spells are aggregated to counts per tenure before any sort.
    """
    events_df = spells.selectExpr(
        f"explode(array({group_col}, '{OVERALL_GROUP}')) AS {group_col}",
        "stack(2, entry, 1, false, exit, -1, left) AS (tenure_days, change, leaves)",
    )
    agg_exprs = "sum(change) AS change", "count_if(leaves) AS leavers"
    by_tenure_df = materialize(
        aggregate(events_df, [group_col, "tenure_days"], *agg_exprs)
    )
    row_count = by_tenure_df.count()
    at_risk_df = (
        with_running_totals(
            by_tenure_df, [group_col], ["tenure_days"], ["change"], row_count
        )
        .filter("leavers > 0")
        .selectExpr(
            group_col, "tenure_days", "change_so_far - change AS at_risk", "leavers"
        )
    )
    factors_df = at_risk_df.selectExpr(
        "*",
        "int(leavers = at_risk) AS ended",
        "log1p(-leavers / at_risk) AS log_staying",
    )
    cumulative_df = with_running_totals(
        factors_df, [group_col], ["tenure_days"], ["ended", "log_staying"], row_count
    )
    survival_expr = "IF(ended_so_far > 0, 0D, exp(log_staying_so_far)) AS survival"
    return cumulative_df.selectExpr(*at_risk_df.columns, survival_expr)

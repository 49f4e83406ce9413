"""Backtest a contact policy by replaying monthly outreach on historical scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER, GRAIN, MONTH
from holdfast.functions.sql import literal
from holdfast.operators.frames import aggregate, union_all
from holdfast.operators.ranking import over, with_row_numbers, with_running_totals
from holdfast.scratch import materialize, spool

COOLDOWN_DAYS = (0, 90)
CONTACT_PERCENT = 10


def replay_contacts(
    predictions: DataFrame,
    rest_days: Sequence[int] = COOLDOWN_DAYS,
    percent: int = CONTACT_PERCENT,
) -> DataFrame:
    """Simulate one model's contacts, with scores and labels, for each cooldown in `rest_days`.

    Each month's capacity is `percent` of its customers, rounded up. Customers who were not
    contacted within the cooldown period are selected by highest score, with ties broken by lowest ID.

    All months are ranked at once. Each month then reads only the top of its ranking, up to its
    capacity plus the maximum number of customers in cooldown. Months with no customers in cooldown
    need no separate materialization step.
    """
    ranked_df = with_row_numbers(predictions, [MONTH], ["score DESC", CUSTOMER])
    ranked_df = spool(ranked_df.select(*GRAIN, "score", "label", "position"))
    monthly_counts = sorted(ranked_df.groupBy(MONTH).count().collect())
    capacities = {month: -(-size * percent // 100) for month, size in monthly_counts}

    def replay_with_cooldown(cooldown_days: int) -> DataFrame:
        contacts_by_month = {}
        for month, capacity in capacities.items():
            recent_months = [
                prior
                for prior in contacts_by_month
                if (month - prior).days <= cooldown_days
            ]
            max_rank = capacity + sum(capacities[prior] for prior in recent_months)
            selected_df = ranked_df.filter(
                f"{MONTH} = {literal(month)} AND position <= {max_rank}"
            )
            if recent_months:
                cooldown_df = union_all(
                    contacts_by_month[prior] for prior in recent_months
                )
                eligible_df = selected_df.join(
                    cooldown_df, CUSTOMER, "left_anti"
                ).selectExpr("*", "1 AS taken")
                reranked_df = with_running_totals(
                    eligible_df, [MONTH], ["position"], ["taken"], max_rank
                )
                selected_df = materialize(
                    reranked_df.filter(f"taken_so_far <= {capacity}").select(
                        ranked_df.columns
                    )
                )
            contacts_by_month[month] = selected_df
        contacts_df = union_all([ranked_df.limit(0), *contacts_by_month.values()])
        return contacts_df.selectExpr(
            f"{cooldown_days} AS rest_days", *GRAIN, "score", "label"
        )

    return union_all(map(replay_with_cooldown, rest_days))


def summarize_replay(
    contacts: DataFrame,
    predictions: DataFrame,
    rest_days: Sequence[int] = COOLDOWN_DAYS,
) -> DataFrame:
    """Count total, repeat and wasted contacts and churners reached, per cooldown period and month.

    A churner counts as reached on their first contact labelled 1. `cumulative_reach` is the share
    of all churners to date who have been reached.
    """
    customer_window = over(["rest_days", CUSTOMER], [MONTH])
    numbered_df = contacts.selectExpr(
        "*",
        f"count(*) {customer_window} AS contact_number",
        f"sum(label) {customer_window} AS times_reached",
    )
    metric_conditions = {
        "contacted": "true",
        "repeat_contacts": "contact_number > 1",
        "wasted_contacts": "label = 0",
        "leavers_reached": "label = 1 AND times_reached = 1",
    }
    count_exprs = (
        f"count_if({condition}) AS {name}"
        for name, condition in metric_conditions.items()
    )
    new_churner_expr = (
        f"label = 1 AND sum(label) {over([CUSTOMER], [MONTH])} = 1 AS is_new_leaver"
    )
    monthly_df = aggregate(
        predictions.selectExpr(MONTH, new_churner_expr),
        [MONTH],
        "count(*) AS n",
        "count_if(is_new_leaver) AS new_leavers",
    )
    join_key = ["rest_days", MONTH]
    running_window = over(["rest_days"], [MONTH])
    reach_expr = f"try_divide(sum(leavers_reached) {running_window}, sum(new_leavers) {running_window})"
    return (
        monthly_df.selectExpr(
            "*", f"explode(array({', '.join(map(str, rest_days))})) AS rest_days"
        )
        .join(aggregate(numbered_df, join_key, *count_exprs), join_key, "left")
        .fillna(0, list(metric_conditions))
        .selectExpr(
            *join_key, "n", *metric_conditions, f"{reach_expr} AS cumulative_reach"
        )
    )

"""Monthly and trailing-window aggregations of contact-centre calls."""

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER, GRAIN
from holdfast.functions.numeric import finite_or_null, flag, ratio_or_zero
from holdfast.operators.frames import aggregate, with_columns
from holdfast.operators.trailing import explode_to_snapshot_months
from holdfast.settings import DEFAULTS

# Teams counted separately, as column name fragment -> call type (matched case-insensitively).
TEAMS = {
    "tech": "Tech",
    "cs_b": "CS&B",
    "loyalty": "Loyalty",
    "customer_finance": "Customer Finance",
    "fttp": "FTTP",
}
_ALL_TEAMS = [*TEAMS, "other"]

MONTHLY_KEY = [CUSTOMER, "call_month"]
MONTHLY_TOTALS = [
    "call_count",
    "total_talk_sec",
    "total_hold_sec",
    *(f"call_{team}_count" for team in _ALL_TEAMS),
]
LAST_MONTH_COUNTS = ["calls_1m_count", "calls_1m_loyalty", "calls_1m_tech"]
CONTACT_SIGNALS = [
    "pct_loyalty_calls",
    "call_recency_ratio",
    "has_loyalty_call",
    "recent_loyalty_call",
]
_ZERO_FILL_COLUMNS = [
    "calls_3m_count",
    "calls_3m_loyalty",
    "calls_3m_tech",
    "calls_3m_total_talk",
    "calls_3m_total_hold",
    "calls_3m_avg_talk",
    "calls_3m_avg_hold",
    *LAST_MONTH_COUNTS,
]


def compute_call_increments(calls: DataFrame) -> DataFrame:
    """Convert each call to an increment in the monthly schema, dropping calls with no date."""
    when_clauses = " ".join(
        rf"WHEN call_type RLIKE r'(?i)\A{call_type}\z' THEN '{team}'"
        for team, call_type in TEAMS.items()
    )
    return (
        calls.filter("event_date IS NOT NULL")
        .selectExpr("*", f"CASE {when_clauses} ELSE 'other' END AS team")
        .selectExpr(
            CUSTOMER,
            "trunc(event_date, 'month') AS call_month",
            "1L AS call_count",
            f"coalesce({finite_or_null('talk_time_seconds')}, 0) AS total_talk_sec",
            f"coalesce({finite_or_null('hold_time_seconds')}, 0) AS total_hold_sec",
            *(
                f"IF(team = '{team}', 1L, 0L) AS call_{team}_count"
                for team in _ALL_TEAMS
            ),
        )
    )


def calls_monthly(calls: DataFrame) -> DataFrame:
    """Aggregate call counts by team, talk time and hold time per customer and month."""
    return aggregate_monthly_calls(compute_call_increments(calls))


def aggregate_monthly_calls(partials: DataFrame) -> DataFrame:
    """Sum call increments or partial monthly aggregates into the `calls_monthly` totals."""
    return aggregate(
        partials, MONTHLY_KEY, *(f"sum({name}) AS {name}" for name in MONTHLY_TOTALS)
    )


def aggregate_call_windows(
    monthly_calls: DataFrame, lookback_months: int = DEFAULTS.lookback_months
) -> DataFrame:
    """Compute trailing and last-month call features per snapshot in a single aggregation.

    Accepts the output of `calls_monthly` or a stream from `compute_call_increments`. Column names
    use `3m` regardless of the lookback, which keeps the model input schema stable.
    """
    totals = aggregate(
        explode_to_snapshot_months(monthly_calls, "call_month", lookback_months),
        GRAIN,
        "sum(call_count) AS calls_3m_count",
        "sum(total_talk_sec) AS calls_3m_total_talk",
        "sum(total_hold_sec) AS calls_3m_total_hold",
        *(f"sum(call_{team}_count) AS call_{team}_3m" for team in _ALL_TEAMS),
        "sum(IF(months_back = 1, call_count, 0)) AS calls_1m_count",
        "sum(IF(months_back = 1, call_loyalty_count, 0)) AS calls_1m_loyalty",
        "sum(IF(months_back = 1, call_tech_count, 0)) AS calls_1m_tech",
    )
    return totals.selectExpr(
        *GRAIN,
        "calls_3m_count",
        "calls_3m_total_talk",
        "calls_3m_total_hold",
        "calls_3m_total_talk / calls_3m_count AS calls_3m_avg_talk",
        "calls_3m_total_hold / calls_3m_count AS calls_3m_avg_hold",
        *(f"call_{team}_3m" for team in _ALL_TEAMS),
        *(
            f"call_{team}_3m / calls_3m_count AS call_{team}_3m_ratio"
            for team in _ALL_TEAMS
        ),
        "call_loyalty_3m AS calls_3m_loyalty",
        "call_tech_3m AS calls_3m_tech",
        "call_cs_b_3m AS calls_3m_csb",
        *LAST_MONTH_COUNTS,
    )


def compute_rolling_call_features(
    monthly_calls: DataFrame, lookback_months: int = DEFAULTS.lookback_months
) -> DataFrame:
    """Compute the trailing-window call features without the last-month counts."""
    return aggregate_call_windows(monthly_calls, lookback_months).drop(
        *LAST_MONTH_COUNTS
    )


def with_call_features(
    panel: DataFrame, calls: DataFrame, lookback_months: int = DEFAULTS.lookback_months
) -> DataFrame:
    """Add call history, call recency and loyalty-call features to each snapshot."""
    return with_monthly_call_features(panel, calls_monthly(calls), lookback_months)


def with_monthly_call_features(
    panel: DataFrame, monthly_calls: DataFrame, lookback_months: int
) -> DataFrame:
    """Add the same features as `with_call_features` from calls pre-aggregated by month."""
    joined = panel.join(
        aggregate_call_windows(monthly_calls, lookback_months), GRAIN, "left"
    )
    filled = with_columns(
        joined, {name: f"coalesce({name}, 0)" for name in _ZERO_FILL_COLUMNS}
    )
    return filled.selectExpr(
        "*",
        f"{ratio_or_zero('calls_3m_loyalty', 'calls_3m_count')} AS pct_loyalty_calls",
        f"calls_1m_count / (calls_3m_count / {lookback_months} + 0.5D) AS call_recency_ratio",
        f"{flag('calls_3m_loyalty > 0')} AS has_loyalty_call",
        f"{flag('calls_1m_loyalty > 0')} AS recent_loyalty_call",
    )

"""Trailing windows over calendar months."""

import datetime

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER, MONTH
from holdfast.functions.sql import literal


def explode_to_snapshot_months(
    monthly_df: DataFrame, month_col: str, lookback_months: int
) -> DataFrame:
    """Explode each monthly row into one row per snapshot month whose lookback window includes it.

    Adds `datevalue` and `months_back`, where 1 is the month just before the snapshot. Grouping by
    customer and `datevalue` then gives a window that excludes the snapshot month, respects
    calendar gaps and covers snapshot months that have no activity themselves.

    Batch input is repartitioned by customer first, so the explode and aggregation need no further
    shuffle. With one row per customer and month, there are no hot keys.
    """
    dated_df = monthly_df.filter(f"{month_col} IS NOT NULL")
    if not monthly_df.isStreaming:
        dated_df = dated_df.repartition(CUSTOMER)
    exploded_df = dated_df.selectExpr(
        "*", f"explode(sequence(1, {lookback_months})) AS months_back"
    )
    return exploded_df.selectExpr(
        "*", f"add_months({month_col}, months_back) AS {MONTH}"
    )


def filter_lookback_window(
    log_df: DataFrame, date_col: str, month: datetime.date | None, lookback_months: int
) -> DataFrame:
    """Filter a log to one snapshot month's lookback window, allowing predicate pushdown."""
    month_expr = f"CAST({literal(month)} AS DATE)"
    return log_df.filter(
        f"{date_col} >= add_months({month_expr}, -{lookback_months}) AND {date_col} < {month_expr}"
    )

"""Broadband usage per month and over trailing windows."""

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER, GRAIN
from holdfast.functions.parsing import parse_decimal
from holdfast.operators.frames import aggregate
from holdfast.operators.trailing import explode_to_snapshot_months
from holdfast.settings import DEFAULTS

MONTHLY_KEY = [CUSTOMER, "year_month"]
_DIRECTIONS = ("download", "upload")
LEVEL_FEATURES = [
    "usage_3m_total_download",
    "usage_3m_total_upload",
    "usage_3m_days",
    "usage_3m_avg_download",
    "usage_3m_avg_upload",
    "download_trend_mom",
]
VOLATILITY_FEATURES = [
    "usage_3m_download_std",
    "usage_3m_upload_std",
    "download_pct_change",
    "download_volatility_cv",
]


def _parse_readings(daily_usage: DataFrame) -> DataFrame:
    return daily_usage.selectExpr(
        CUSTOMER,
        "trunc(calendar_date, 'month') AS year_month",
        f"{parse_decimal('usage_download_mbs', padded=True)} AS download",
        f"{parse_decimal('usage_upload_mbs', padded=True)} AS upload",
    )


def usage_monthly(daily_usage: DataFrame) -> DataFrame:
    """Aggregate usage readings to one row per customer ID and month. Supports streaming input.

    Unparseable volumes become null but still count as recorded readings. This runs before any
    join, so map-side aggregation reduces a heavily skewed account to a few rows per task.
    """
    return aggregate(
        _parse_readings(daily_usage),
        MONTHLY_KEY,
        "avg(download) AS avg_download_mbs",
        "avg(upload) AS avg_upload_mbs",
        "sum(download) AS total_download_mbs",
        "sum(upload) AS total_upload_mbs",
        "count(*) AS usage_days_recorded",
    )


def aggregate_usage_totals(daily_usage: DataFrame) -> DataFrame:
    """Aggregate like `usage_monthly`, with counts instead of means so partial results can merge."""
    return aggregate(
        _parse_readings(daily_usage),
        MONTHLY_KEY,
        *(f"sum({direction}) AS {direction}" for direction in _DIRECTIONS),
        *(f"count({direction}) AS readable_{direction}s" for direction in _DIRECTIONS),
        "count(*) AS readings",
    )


def merge_usage_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial results of `aggregate_usage_totals` into the same output as `usage_monthly`."""
    return aggregate(
        partial_totals,
        MONTHLY_KEY,
        *(
            f"try_divide(sum({direction}), sum(readable_{direction}s)) AS avg_{direction}_mbs"
            for direction in _DIRECTIONS
        ),
        *(f"sum({direction}) AS total_{direction}_mbs" for direction in _DIRECTIONS),
        "sum(readings) AS usage_days_recorded",
    )


def aggregate_usage_windows(
    monthly_usage: DataFrame, lookback_months: int = DEFAULTS.lookback_months
) -> DataFrame:
    """Compute trailing usage level, trend and volatility per customer ID and snapshot month.

    Uses a single aggregation. Averages are per recorded reading; trend and volatility are based on
    the monthly means.
    """
    totals_df = aggregate(
        explode_to_snapshot_months(monthly_usage, "year_month", lookback_months),
        GRAIN,
        "coalesce(sum(total_download_mbs), 0) AS usage_3m_total_download",
        "coalesce(sum(total_upload_mbs), 0) AS usage_3m_total_upload",
        "sum(usage_days_recorded) AS usage_3m_days",
        """max(avg_download_mbs) FILTER (WHERE months_back = 1)
           - max(avg_download_mbs) FILTER (WHERE months_back = 2) AS download_trend_mom""",
        "stddev_samp(avg_download_mbs) AS usage_3m_download_std",
        "stddev_samp(avg_upload_mbs) AS usage_3m_upload_std",
    )
    averages_df = totals_df.selectExpr(
        "*",
        "usage_3m_total_download / usage_3m_days AS usage_3m_avg_download",
        "usage_3m_total_upload / usage_3m_days AS usage_3m_avg_upload",
    )
    return averages_df.selectExpr(
        *GRAIN,
        *LEVEL_FEATURES,
        "usage_3m_download_std",
        "usage_3m_upload_std",
        """try_divide(download_trend_mom, nullif(usage_3m_avg_download, 0) + 1)
           AS download_pct_change""",
        "try_divide(usage_3m_download_std, usage_3m_avg_download + 1) AS download_volatility_cv",
    )


def with_usage_features(
    panel: DataFrame,
    monthly_usage: DataFrame,
    lookback_months: int = DEFAULTS.lookback_months,
) -> DataFrame:
    """Add trailing usage features to each snapshot, or nulls if its window has no readings."""
    return panel.join(
        aggregate_usage_windows(monthly_usage, lookback_months), GRAIN, "left"
    )

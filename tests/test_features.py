"""Tests for snapshot and trailing-window features against hand-computed values."""

import datetime

from holdfast import CustomerBase
from holdfast.columns import MONTH
from holdfast.functions import packages
from holdfast.functions.sql import literal
from holdfast.operators import calls, features, usage
from holdfast.operators.frames import create_small_table
from tests.support import (
    assert_rows_equal,
    configured,
    parse_date,
    make_snapshot_row,
    table,
)


def make_call_row(event_date: str, call_type: str = "Tech") -> tuple:
    return "a", parse_date(event_date), call_type, 60.0, None


def make_usage_row(calendar_date: str, download: str) -> tuple:
    return "a", parse_date(calendar_date), download, None


def compute_usage_features(spark, usage_rows, *columns):
    windows_df = usage.aggregate_usage_windows(
        usage.usage_monthly(table(spark, "daily_usage", usage_rows))
    )
    return windows_df.selectExpr("month(datevalue)", *columns)


def test_calls_count_only_toward_subsequent_months(spark):
    calls_df = table(
        spark,
        "calls",
        [
            make_call_row("2024-01-01"),
            make_call_row("2024-01-31"),
            make_call_row("2024-03-15"),
        ],
    )
    monthly_df = calls.calls_monthly(calls_df)
    columns = "month(datevalue)", "calls_3m_count", "calls_1m_count"
    assert_rows_equal(
        calls.aggregate_call_windows(monthly_df).selectExpr(*columns),
        [(2, 2, 2), (3, 2, 0), (4, 3, 1), (5, 1, 0), (6, 1, 0)],
    )
    assert_rows_equal(
        calls.aggregate_call_windows(monthly_df, 1).selectExpr(*columns),
        [(2, 2, 2), (4, 1, 1)],
    )


def test_no_prior_calls_yields_zero_counts_and_null_billing_count(spark):
    panel_df = table(spark, "customer_info", [make_snapshot_row("a", "2024-01-01")])
    joined_df = calls.with_call_features(
        panel_df, table(spark, "calls", [make_call_row("2024-01-01")])
    )
    columns = (
        "calls_3m_count",
        "calls_3m_avg_talk",
        "call_recency_ratio",
        "calls_3m_csb",
    )
    assert_rows_equal(joined_df.select(*columns), [(0, 0.0, 0.0, None)])


def test_unparseable_usage_counts_as_zero_in_trailing_average(spark):
    usage_rows = [
        make_usage_row("2024-01-05", volume) for volume in ("10", "20", "n/a")
    ]
    usage_rows.append(make_usage_row("2024-06-05", "n/a"))
    assert_rows_equal(
        compute_usage_features(spark, usage_rows, "usage_3m_avg_download"),
        [(2, 10.0), (3, 10.0), (4, 10.0), (7, 0.0), (8, 0.0), (9, 0.0)],
    )


def test_trend_requires_consecutive_months_but_volatility_does_not(spark):
    usage_rows = [
        make_usage_row("2024-01-05", "10"),
        make_usage_row("2024-03-05", "30"),
    ]
    assert_rows_equal(
        compute_usage_features(
            spark, usage_rows, "download_trend_mom", "usage_3m_download_std"
        ),
        [
            (2, None, None),
            (3, None, None),
            (4, None, 200**0.5),
            (5, None, None),
            (6, None, None),
        ],
    )


def test_pct_change_and_cv_are_null_when_denominator_is_zero(spark):
    usage_rows = [make_usage_row("2024-01-05", "-3"), make_usage_row("2024-02-05", "1")]
    features_df = compute_usage_features(
        spark, usage_rows, "download_pct_change", "download_volatility_cv"
    )
    assert_rows_equal(features_df, [(month, None, None) for month in range(2, 6)])


def test_speed_ratios_are_null_at_zero_speed_and_clipped_otherwise(spark):
    rows = [
        make_snapshot_row("a", "2024-01-01", speed=speed, line_speed=30.0)
        for speed in (0, 10, None)
    ]
    features_df = features.with_contract_speed_features(
        table(spark, "customer_info", rows)
    )
    assert_rows_equal(
        features_df.select(
            "speed_gap", "speed_ratio", "speed_underperformance", "ooc_days_capped"
        ),
        [(30.0, None, None, None), (20.0, 3.0, -1.0, None), (None, None, None, None)],
    )


def test_package_names_are_parsed_by_first_matching_pattern(spark):
    # These package names are synthetic.
    expected = [
        ("Fibre 65 with TV (FTTC)", 65.0, "fttc", "broadband_tv"),
        ("Full Fibre 500 (FTTP-CF) VOIP", 500.0, "fttp_cf", "broadband_voip"),
        (
            "900 then 35 (fttp-or) Data Only, calls barred",
            900.0,
            "fttp_or",
            "broadband_only",
        ),
        ("BB with Anytime (SMPF)", None, "mpf", "broadband_calls"),
        ("Voice Only (WLR)", None, "wlr", "voice_only"),
        ("Recall FTTC/GFast", None, "gfast", "broadband_calls"),
        ("Ships_65 CinéTV 350", None, "unknown", "other"),
        (None, None, "unknown", "unknown"),
    ]
    names_df = create_small_table(spark, (row[:1] for row in expected), "name string")
    parsers = packages.package_speed, packages.package_tech, packages.package_bundle
    parse_exprs = (parse(packages.lowercase_ascii("name")) for parse in parsers)
    assert_rows_equal(names_df.selectExpr("name", *parse_exprs), expected)


def test_features_do_not_leak_current_or_future_month_activity(spark, awkward_dir):
    base = CustomerBase(spark, awkward_dir)
    month = "DATE'2024-08-01'"
    point_in_time_df = features.build_master_table(
        base.panel,
        base.calls.filter(f"event_date < {month}"),
        usage.usage_monthly(base.daily_usage.filter(f"calendar_date < {month}")),
    )
    expected = base.master.filter(f"{MONTH} = {month}").collect()
    assert any(row.calls_3m_count and row.usage_3m_days for row in expected)
    assert_rows_equal(point_in_time_df.filter(f"{MONTH} = {month}"), expected)


def test_literals_round_trip_regardless_of_parser_escape_setting(spark):
    values = [
        "",
        "it's \\n ${spark.app.name} é\n",
        0.1 + 0.2,
        -5e-324,
        -7,
        datetime.date.min,
        None,
    ]
    for escaped in ("true", "false"):
        with configured(spark, {"spark.sql.parser.escapedStringLiterals": escaped}):
            assert (
                list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
            )

"""Tests for labels, the censoring cutoff and key uniqueness, using hand-computed cases."""

import math

import pytest
from pyspark.errors import PySparkException

from holdfast import CustomerBase, Settings
from holdfast.columns import CUSTOMER
from holdfast.operators.validation import require_unique
from tests.support import (
    assert_rows_equal,
    cease,
    parse_date,
    make_snapshot_row,
    table,
    write_tables,
)


def make_customer_base(spark, folder, snapshots, ceases, **settings) -> CustomerBase:
    data_dir = write_tables(folder, {"customer_info": snapshots, "cease": ceases})
    return CustomerBase(spark, data_dir, Settings(**settings))


def test_label_window_excludes_snapshot_date_and_includes_horizon_end(spark, tmp_path):
    cease_dates = {
        "same day": "2024-01-01",
        "next day": "2024-01-02",
        "day 90": "2024-03-31",
        "day 91": "2024-04-01",
        "undated": None,
    }
    snapshots = [
        make_snapshot_row(customer_id, "2024-01-01")
        for customer_id in [*cease_dates, "never"]
    ]
    base = make_customer_base(
        spark, tmp_path, snapshots, [cease(*order) for order in cease_dates.items()]
    )
    expected = [
        ("next day", 1),
        ("day 90", 1),
        ("day 91", 0),
        ("undated", 0),
        ("never", 0),
    ]
    assert_rows_equal(base.panel.select(CUSTOMER, "label"), expected)


def test_labels_use_first_cease_and_configured_horizon(spark, tmp_path):
    snapshots = [make_snapshot_row("a", f"2024-0{month}-01") for month in range(1, 6)]
    ceases = [cease("a", "2024-05-20"), cease("a", "2024-03-10")]
    panel = make_customer_base(
        spark, tmp_path, snapshots, ceases, horizon_days=30
    ).panel
    assert_rows_equal(
        panel.selectExpr("month(datevalue)", "label"), [(1, 0), (2, 0), (3, 1)]
    )


def test_cutoff_ignores_unknown_customers(spark, tmp_path):
    snapshots = [
        make_snapshot_row("a", "2024-05-01"),
        make_snapshot_row("a", "2024-06-01"),
    ]
    ceases = [
        cease("a", "2024-09-15"),
        cease("A", "2030-01-01"),
        cease(None, "2030-01-01"),
    ]
    base = make_customer_base(spark, tmp_path, snapshots, ceases)
    assert_rows_equal(
        base.cutoff,
        [
            (
                parse_date("2024-09-15"),
                parse_date("2024-05-01"),
                parse_date("2024-07-30"),
                47,
            )
        ],
    )
    assert_rows_equal(
        base.panel.selectExpr("month(datevalue)", "is_clean"), [(5, True), (6, False)]
    )


def test_all_snapshots_are_censored_without_ceases(spark, tmp_path):
    base = make_customer_base(
        spark, tmp_path, [make_snapshot_row("a", "2020-01-01")], []
    )
    assert_rows_equal(base.cutoff, [(None, None, None, None)])
    assert_rows_equal(base.panel.select("label", "is_clean"), [(0, False)])


def test_latest_month_is_last_month_with_at_risk_customers(spark, tmp_path):
    snapshots = [
        make_snapshot_row("a", "2024-01-01"),
        make_snapshot_row("b", "2024-02-01"),
    ]
    base = make_customer_base(spark, tmp_path, snapshots, [cease("b", "2024-01-15")])
    assert base.latest_month == parse_date("2024-01-01")


def test_duplicate_key_raises_even_on_count(spark):
    duplicates_df = table(
        spark, "customer_info", [make_snapshot_row("a", "2024-01-01")] * 2
    )
    with pytest.raises(PySparkException, match="More than one row for a 2024-01-01"):
        require_unique(duplicates_df).count()


@pytest.mark.parametrize(
    "setting", [{"horizon_days": 0}, {"embargo_months": -1}, {"max_trees": 0}]
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)

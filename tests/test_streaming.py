"""Tests that streaming tables match batch results regardless of arrival order, failures or replays."""

import pytest

from holdfast import CustomerBase
from holdfast.streaming.live_tables import KnownCustomers
from tests.support import cease, make_snapshot_row, table


def test_known_customers_are_reloaded_only_after_new_snapshots(spark, tmp_path):
    customers = KnownCustomers(CustomerBase(spark, str(tmp_path)).inputs)
    for expected_count, customer_id in enumerate("ab", 1):
        snapshots_df = table(
            spark, "customer_info", [make_snapshot_row(customer_id, "2024-01-01")]
        )
        snapshots_df.write.mode("append").parquet(str(tmp_path / "customer_info"))
        assert customers.current()[1].count() == expected_count
        assert customers.current()[1] is customers.current()[1]

"""Incrementally merge externally delivered files into stored tables."""

import datetime

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER, GRAIN, MONTH
from holdfast.operators import calls, labels
from holdfast.operators.frames import aggregate, create_small_table, with_columns
from holdfast.operators.joins import broadcast_if_small, join_skewed
from holdfast.operators.validation import (
    filter_summary_to_known_customers,
    require_unique,
)
from holdfast.scratch import materialize
from holdfast.settings import DEFAULTS
from holdfast.sources import schemas
from holdfast.sources.deliveries import parse_delivery
from holdfast.sources.keyed_table import DELETED, KeyedTable
from holdfast.sources.store import Store

_CHANGES_SCHEMA = (
    f"{CUSTOMER} string, {MONTH} date, merge_action string, old_label int, new_label int, "
    "old_is_clean boolean, new_is_clean boolean"
)


class StoredCalls:
    """The monthly call table, with a manifest of the files already merged into it.

    The rows, manifest and quarantine table are committed atomically, so each file is applied
    exactly once even if a merge is interrupted and retried.
    """

    def __init__(self, store: Store) -> None:
        self.table = KeyedTable(store, calls.MONTHLY_KEY, month="call_month")

    def initialise(self, calls_monthly: DataFrame) -> None:
        """Create the table from the main call log's monthly totals if it does not exist."""
        if not self.table.exists():
            manifest = create_small_table(
                calls_monthly.sparkSession, [], "file_name string"
            )
            initial_df = calls_monthly.selectExpr("*", "0L AS delivered_calls")
            self.table.commit(initial_df, {"merged_files": manifest})

    def merge(self, lines: DataFrame, customers: DataFrame) -> None:
        """Upsert the monthly totals, adding calls from files not yet in the manifest."""
        manifest = self.table.side_table("merged_files")
        incoming_files = lines.select("file_name").distinct()
        new_files = materialize(incoming_files.join(manifest, "file_name", "left_anti"))
        if new_files.isEmpty():
            return
        delivery = parse_delivery(
            join_skewed(lines, new_files, "file_name"), schemas.CALLS
        )
        monthly_df = filter_summary_to_known_customers(
            calls.calls_monthly(delivery.accepted), customers
        )
        increment_df = materialize(
            monthly_df.selectExpr("*", "call_count AS delivered_calls")
        )
        merge_keys = broadcast_if_small(
            increment_df.select(calls.MONTHLY_KEY), increment_df.count()
        )
        existing_df = self.table.read(labels.months_of(increment_df, "call_month"))
        matched_df = existing_df.join(merge_keys, calls.MONTHLY_KEY, "left_semi")
        sum_exprs = (
            f"sum({name}) AS {name}"
            for name in [*calls.MONTHLY_TOTALS, "delivered_calls"]
        )
        self.table.commit(
            aggregate(
                matched_df.unionByName(increment_df), calls.MONTHLY_KEY, *sum_exprs
            ),
            {
                "merged_files": manifest.unionByName(new_files),
                "quarantine": delivery.rejected,
            },
        )

    def read(self) -> DataFrame:
        """Return the current rows with a `merge_action` of unchanged, inserted or updated."""
        return self.table.read().selectExpr(
            *calls.MONTHLY_KEY,
            *calls.MONTHLY_TOTALS,
            """CASE delivered_calls WHEN 0 THEN 'unchanged' WHEN call_count THEN 'inserted'
               ELSE 'updated' END AS merge_action""",
        )


class StoredPanel:
    """The labelled panel and its cutoff, updated incrementally from late-arriving cease orders.

    A new cease can only move a customer's first cease earlier and the cutoff later, so previous
    ceases need no reprocessing and only potentially affected months are read. A manifest of file
    names and checksums prevents an unchanged file from being merged twice.
    """

    def __init__(self, store: Store, horizon_days: int = DEFAULTS.horizon_days) -> None:
        self.table = KeyedTable(store, GRAIN, month=MONTH)
        self._horizon_days = horizon_days

    def initialise(self, panel: DataFrame, cutoff: DataFrame) -> None:
        """Create the table from a panel and its cutoff if it does not exist."""
        if not self.table.exists():
            manifest = create_small_table(
                panel.sparkSession, [], "file_name string, checksum bigint"
            )
            self.table.commit(
                require_unique(panel), {"cutoff": cutoff, "merged_files": manifest}
            )

    def read(self) -> DataFrame:
        """Return the current panel."""
        return self.table.read()

    def cutoff(self) -> DataFrame:
        """Return the current censoring cutoff."""
        return self.table.side_table("cutoff")

    def _months_within_reach(
        self, ceases: DataFrame, cutoff: DataFrame
    ) -> list[datetime.date]:
        """Return the months whose rows may be relabelled, deleted or newly marked as clean."""
        min_cease_date = (
            ceases.selectExpr("min(cease_placed_date)").first()[0] or datetime.date.max
        )
        old_end, new_end = (
            df.first().data_end or datetime.date.min for df in (self.cutoff(), cutoff)
        )
        return [
            month
            for month in self.table.months()
            if (min_cease_date - month).days <= self._horizon_days
            or old_end < month <= new_end
        ]

    def merge(self, lines: DataFrame, customers: DataFrame) -> DataFrame:
        """Apply delivered cease files, and return each changed row's old and new state."""
        manifest = self.table.side_table("merged_files")
        checksum_expr = "bit_xor(xxhash64(line_no, line_text)) AS checksum"
        incoming_files = aggregate(lines, ["file_name"], checksum_expr)
        new_files = materialize(
            incoming_files.join(manifest, manifest.columns, "left_anti")
        )
        if new_files.isEmpty():
            return create_small_table(lines.sparkSession, [], _CHANGES_SCHEMA)
        new_lines = join_skewed(lines, new_files.select("file_name"), "file_name")
        delivery = parse_delivery(new_lines, schemas.CEASE)
        ceases = materialize(delivery.accepted.select(CUSTOMER, "cease_placed_date"))
        latest_ceases = labels.last_ceases(ceases, customers).union(
            self.cutoff().select("max_cease_date")
        )
        cutoff = materialize(labels.cutoff_after(latest_ceases, self._horizon_days))

        panel = self.table.read(self._months_within_reach(ceases, cutoff))
        existing_df = panel.selectExpr(
            "*", "label AS old_label", "is_clean AS old_is_clean"
        )
        joined_df = existing_df.join(
            broadcast_if_small(labels.first_ceases(ceases)), CUSTOMER, "left"
        )
        update_exprs = {
            "label": f"greatest(label, {labels.ceases_within(self._horizon_days)})",
            DELETED: f"NOT {labels.AT_RISK}",
        }
        updated_df = labels.with_clean_flag(
            with_columns(joined_df, update_exprs), cutoff
        )
        changes = materialize(
            updated_df.filter(
                f"{DELETED} OR label <> old_label OR is_clean <> old_is_clean"
            )
        )
        merged_files = manifest.unionByName(new_files)
        self.table.commit(
            changes.select(*panel.columns, DELETED),
            {
                "cutoff": cutoff,
                "merged_files": merged_files,
                "quarantine": delivery.rejected,
            },
        )
        return changes.selectExpr(
            *GRAIN,
            f"IF({DELETED}, 'deleted', 'updated') AS merge_action",
            "old_label",
            f"IF({DELETED}, NULL, label) AS new_label",
            "old_is_clean",
            f"IF({DELETED}, NULL, is_clean) AS new_is_clean",
        )

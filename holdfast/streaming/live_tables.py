"""Streaming aggregates that are upserted into stored tables.

The aggregates reuse the batch operators, run in update mode. There is no watermark, because rows
arrive months late and must still be counted: the state holds one small entry per table row, in
RocksDB rather than on the heap. Each micro-batch emits the new totals for the keys it updated,
so replaying a batch is idempotent.

Totals for customer IDs without a snapshot are stored in a separate pending table. When the
snapshots change, rows move between the two, so the live table always matches its batch equivalent.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.columns import CUSTOMER, GRAIN, MONTH
from holdfast.concurrency import run_concurrently
from holdfast.operators import calls, labels, usage
from holdfast.operators.frames import create_small_table
from holdfast.operators.validation import (
    get_customer_ids,
    filter_summary_to_known_customers,
)
from holdfast.scratch import materialize
from holdfast.session import default_options
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import schemas
from holdfast.sources.keyed_table import DELETED, KeyedTable
from holdfast.sources.store import Store
from holdfast.sources.tables import InputFolder

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class KnownCustomers:
    """Cache of the customer IDs that have a snapshot, refreshed when a snapshot file changes."""

    def __init__(self, inputs: InputFolder) -> None:
        self._inputs = inputs
        self._latest: dict[int | None, DataFrame] = {}

    def current(self) -> tuple[int | None, DataFrame]:
        """Return the current fingerprint of the snapshot files and their distinct customer IDs."""
        version = self._inputs.locate("customer_info").fingerprint()
        if version not in self._latest:
            self._latest = {
                version: materialize(
                    get_customer_ids(self._inputs.read("customer_info"))
                )
            }
        return version, self._latest[version]


class _Sink:
    """Writes to a live table, routing customers without a snapshot to a pending table."""

    def __init__(self, table: KeyedTable, customers: KnownCustomers) -> None:
        self._table = table
        self._waiting = KeyedTable(table.store.within("unknown_customers"), table.key)
        self._customers = customers

    def follow_snapshots(self) -> tuple[int | None, DataFrame]:
        """Move rows between tables for customers added or removed since the last commit.

        The live table commits last and records the snapshot version, so retrying a crash is safe.
        """
        version, known_ids_df = self._customers.current()
        if self._table.exists() and self._table.note() != version:
            live_df = self._table.read()
            unmatched_df = live_df.join(known_ids_df, CUSTOMER, "left_anti")
            self._hold_back(unmatched_df)
            # A pending row is stale once its customer is in the live table.
            promoted_df = filter_summary_to_known_customers(
                self._waiting.read(), known_ids_df
            ).join(live_df, CUSTOMER, "left_anti")
            tombstones_df = unmatched_df.selectExpr("*", f"true AS {DELETED}")
            changes_df = promoted_df.selectExpr("*", f"false AS {DELETED}").unionByName(
                tombstones_df
            )
            self._table.commit(changes_df, note=version)
        return version, known_ids_df

    def upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert known customers' totals into the live table and the rest into the pending one."""
        # Materialize first so that every state partition commits, even if the joins skip some.
        batch_df = materialize(batch_df)
        version, known_ids_df = self.follow_snapshots()
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._table.commit(
                filter_summary_to_known_customers(batch_df, known_ids_df), note=version
            ),
            lambda: self._hold_back(batch_df.join(known_ids_df, CUSTOMER, "left_anti")),
        )

    def _hold_back(self, df: DataFrame) -> None:
        """Upsert rows into the pending table, skipping empty commits once the table exists."""
        if not (self._waiting.exists() and (df := materialize(df)).isEmpty()):
            self._waiting.commit(df)


class LiveTable(NamedTuple):
    """Definition of a streaming table: input schema, aggregation, key columns and month column."""

    schema: schemas.Schema
    summarise: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    month: str | None = None

    def file_stream(
        self, spark: SparkSession, landing_dir: str, files_per_batch: int = 1_000
    ) -> DataFrame:
        """Stream Parquet files from a landing directory using the declared schema."""
        reader = spark.readStream.schema(schemas.to_ddl(self.schema))
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def maintain(
        self,
        stream_df: DataFrame,
        customers: KnownCustomers,
        store: Store,
        interval: str | None = None,
        state_partitions: int = 200,
    ) -> StreamingQuery:
        """Start or resume the query that upserts known customers' changed rows into the store.

        Snapshot changes are applied at startup and before each micro-batch.

        The query stops after processing all available data, unless a trigger `interval` is given.
        The number of state partitions is fixed on the first run: the session's shuffle partition
        count if set, otherwise `state_partitions`.
        """
        sink = _Sink(KeyedTable(store, self.key, self.month), customers)
        sink.follow_snapshots()
        writer = (
            self.summarise(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(sink.upsert)
            .option("checkpointLocation", (store.folder / "stream_checkpoint").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        state_conf = {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(state_partitions),
        }
        with default_options(stream_df.sparkSession, state_conf):
            return writer.start()

    def read(self, store: Store) -> DataFrame:
        """Read the table as of the last completed micro-batch; empty if none has completed."""
        table = KeyedTable(store, self.key, self.month)
        if table.exists():
            return table.read()
        return self.summarise(
            create_small_table(store.spark, [], schemas.to_ddl(self.schema))
        )


def get_live_tables(settings: Settings = DEFAULTS) -> dict[str, LiveTable]:
    """Return the live table definitions, keyed by name."""

    def aggregate_rolling_calls(stream_df: DataFrame) -> DataFrame:
        return calls.compute_rolling_call_features(
            calls.compute_call_increments(stream_df), settings.lookback_months
        )

    return {
        "usage_monthly": LiveTable(
            schemas.DAILY_USAGE, usage.usage_monthly, usage.MONTHLY_KEY, "year_month"
        ),
        "rolling_calls": LiveTable(
            schemas.CALLS, aggregate_rolling_calls, GRAIN, MONTH
        ),
        "first_cease": LiveTable(schemas.CEASE, labels.first_ceases, [CUSTOMER]),
    }

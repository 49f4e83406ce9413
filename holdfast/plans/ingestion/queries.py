"""Queries that load, validate and label the raw tables, and merge delivered files."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import MONTH
from holdfast.customer_base import CustomerBase
from holdfast.jobs.ingestion import store_validated_sources
from holdfast.jobs.merges import StoredCalls, StoredPanel
from holdfast.operators import validation
from holdfast.operators.profiling import profile_sources
from holdfast.sources import schemas
from holdfast.sources.deliveries import parse_delivery
from holdfast.sources.store import Store
from holdfast.sources.tables import InputFolder


def load_raw_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the four validated sources for downstream jobs and count accepted and rejected rows."""
    return store_validated_sources(
        CustomerBase(spark, data_dir), Store(spark, output_dir)
    )


def validated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level call log, filtered to known customers."""
    base = CustomerBase(spark, data_dir)
    return validation.filter_log_to_known_customers(base.calls, base.customers)


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer IDs in each log that have no snapshot, for upstream investigation."""
    base = CustomerBase(spark, data_dir)
    logs = {"calls": base.calls, "cease": base.cease, "daily_usage": base.daily_usage}
    return validation.find_orphan_ids(logs, base.customers)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's row count and approximate distinct IDs, per month and overall."""
    base = CustomerBase(spark, data_dir)
    return profile_sources(
        {
            "customer_info": (base.customer_info, MONTH),
            "cease": (base.cease, "cease_placed_date"),
            "calls": (base.calls, "event_date"),
            "daily_usage": (base.daily_usage, "calendar_date"),
        }
    )


def _read_delivery(
    inputs: InputFolder, table: str, schema: schemas.Schema, store: Store
) -> DataFrame:
    delivery = parse_delivery(inputs.read(table), schema)
    inputs.bind(store, [table]).table("quarantine", delivery.rejected)
    return delivery.accepted


def read_calls_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered call files. Malformed lines are written to `quarantine`."""
    inputs = InputFolder(spark, data_dir)
    return _read_delivery(inputs, "calls_csv", schemas.CALLS, Store(spark, output_dir))


def read_cease_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered cease files. Malformed lines are written to `quarantine`."""
    inputs = InputFolder(spark, data_dir)
    return _read_delivery(inputs, "cease_csv", schemas.CEASE, Store(spark, output_dir))


def usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and total usage and the number of readings, per known customer and month."""
    return CustomerBase(spark, data_dir).usage_monthly


def calls_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts by team, with talk and hold time, per known customer and month."""
    return CustomerBase(spark, data_dir).calls_monthly


def censoring_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last month whose 90-day labels are fully observed."""
    return CustomerBase(spark, data_dir).cutoff


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per at-risk customer-month, labelled by whether a cease follows in 90 days."""
    return validation.require_unique(CustomerBase(spark, data_dir).panel)


def merge_call_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each delivered file exactly once and return the stored monthly call table."""
    base = CustomerBase(spark, data_dir)
    stored_calls = StoredCalls(Store(spark, output_dir))
    stored_calls.initialise(base.calls_monthly)
    stored_calls.merge(base.inputs.read("calls_csv"), base.customers)
    return stored_calls.read()


def merge_late_ceases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving ceases into the stored panel and return relabelled or removed rows."""
    base = CustomerBase(spark, data_dir)
    stored_panel = StoredPanel(Store(spark, output_dir))
    stored_panel.initialise(base.panel, base.cutoff)
    return stored_panel.merge(base.inputs.read("cease_csv"), base.customers)

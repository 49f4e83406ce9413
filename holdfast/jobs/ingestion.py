"""Ingestion: validate the four sources once and store them for downstream jobs."""

from pyspark.sql import DataFrame

from holdfast.concurrency import map_concurrently
from holdfast.customer_base import CustomerBase
from holdfast.operators.validation import (
    filter_summary_to_known_customers,
    filter_log_to_known_customers,
    summarize_validation,
)
from holdfast.scratch import materialize
from holdfast.sources.store import Store


def store_validated_sources(base: CustomerBase, store: Store) -> DataFrame:
    """Write each source filtered to known customers, and summarize accepted and rejected rows.

    Usage is aggregated by month. Any job that reads these sources can use the output folder as
    its input to avoid scanning daily usage.
    """
    return base.inputs.bind(store).table(
        "validation_summary", lambda: _validate(base, store)
    )


def _validate(base: CustomerBase, store: Store) -> DataFrame:
    customers, usage = map_concurrently(
        base.spark, materialize, [base.customers, base.rolled_up_usage]
    )
    store.tables(
        {
            "customer_info": base.customer_info,
            "calls": lambda: filter_log_to_known_customers(base.calls, customers),
            "cease": lambda: filter_log_to_known_customers(base.cease, customers),
            "usage_monthly": filter_summary_to_known_customers(usage, customers),
        }
    )
    sources = {
        "customer_info": base.customer_info,
        "calls": base.calls,
        "cease": base.cease,
        "usage_monthly": usage,
    }
    return summarize_validation(sources, customers)

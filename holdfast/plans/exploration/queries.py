"""Queries that profile the raw tables and the labelled panel."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import SNAPSHOT_NUMBERS
from holdfast.customer_base import CustomerBase
from holdfast.jobs.exploration import MIX_FEATURES, RAW_CATEGORIES, run_exploration
from holdfast.operators import profiling, survival
from holdfast.operators.features import with_business_groups, with_missing_category
from holdfast.sources.store import Store


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables and return a summary of the panel and its strongest feature."""
    return run_exploration(CustomerBase(spark, data_dir), Store(spark, output_dir))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's row count, customer count, date range and churn rates."""
    return profiling.profile_panel(CustomerBase(spark, data_dir).panel)


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize nulls in the panel's numeric columns. Missing strings are treated as a category."""
    return profiling.summarize_nulls(
        CustomerBase(spark, data_dir).panel, SNAPSHOT_NUMBERS
    )


def monthly_ceases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cease orders by the month they were placed."""
    base = CustomerBase(spark, data_dir)
    return profiling.count_monthly_ceases(base.cease, base.customers)


def top_cease_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent cease reasons."""
    base = CustomerBase(spark, data_dir)
    return profiling.get_top_cease_reasons(base.cease, base.customers)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of contract statuses and technologies in the raw snapshots."""
    return profiling.compute_category_distribution(
        CustomerBase(spark, data_dir).customer_info, MIX_FEATURES
    )


def churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90-day churn rate by month, flagging months whose labels are still censored."""
    return profiling.compute_churn_by_month(CustomerBase(spark, data_dir).panel)


def numeric_signal_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, quartiles and box plot whiskers of each raw numeric feature by label."""
    return profiling.summarize_by_label(
        CustomerBase(spark, data_dir).panel, SNAPSHOT_NUMBERS
    )


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw statuses, technologies and sales channels with the highest churn rates."""
    panel = with_missing_category(CustomerBase(spark, data_dir).panel)
    return profiling.compute_churn_by_category(panel, RAW_CATEGORIES)


def rare_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call type's share of known customers' calls, flagging those below 1%."""
    base = CustomerBase(spark, data_dir)
    return profiling.flag_rare_labels(base.calls, base.customers, "call_type")

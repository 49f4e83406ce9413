"""Queries for each feature family, the master table and the model inputs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import GRAIN
from holdfast.customer_base import CustomerBase
from holdfast.functions.sql import literal
from holdfast.operators import calls, features, sampling, usage
from holdfast.operators.frames import union_all
from holdfast.scratch import materialize
from holdfast.sources.store import Store

AUDIT_SAMPLE_SIZE = 300_000
EXPLAIN_SAMPLE_SIZE = 20_000


def categorical_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive contract status, technology and sales channel groups and flags for each snapshot."""
    return features.with_business_groups(CustomerBase(spark, data_dir).panel).select(
        *GRAIN,
        "contract_status_clean",
        "contract_status_risk",
        "technology_clean",
        "technology_group",
        "is_legacy_tech",
        "sales_channel_group",
        "is_digital_acquisition",
        "is_migrated",
    )


def package_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's package speed, technology, bundle and name (top ten names only)."""
    return features.with_package_attributes(CustomerBase(spark, data_dir).panel).select(
        *GRAIN,
        "package_speed",
        "package_tech",
        "package_bundle_type",
        "crm_package_grouped",
    )


def contract_speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed shortfall, out-of-contract and payment features for each snapshot."""
    panel = CustomerBase(spark, data_dir).panel
    raw_columns = [name for name in panel.columns if name not in GRAIN]
    return features.with_contract_speed_features(panel).drop(*raw_columns)


def rolling_call_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls over the previous three calendar months, per customer and month."""
    return calls.compute_rolling_call_features(
        CustomerBase(spark, data_dir).calls_monthly
    )


def call_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-month call counts and rising or retention contact signals per snapshot."""
    base = CustomerBase(spark, data_dir)
    features_df = calls.with_call_features(base.panel, base.calls)
    return features_df.select(*GRAIN, *calls.LAST_MONTH_COUNTS, *calls.CONTACT_SIGNALS)


def rolling_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and download trend over the prior three calendar months, per customer-month."""
    windows = usage.aggregate_usage_windows(CustomerBase(spark, data_dir).usage_monthly)
    return windows.select(*GRAIN, *usage.LEVEL_FEATURES)


def usage_volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute and relative usage volatility and change for each customer."""
    windows = usage.aggregate_usage_windows(CustomerBase(spark, data_dir).usage_monthly)
    return windows.select(*GRAIN, *usage.VOLATILITY_FEATURES)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 model inputs, with flags marking the training and scoring rows."""
    base = CustomerBase(spark, data_dir)
    return features.model_inputs(base.master, base.latest_month)

"""Queries that assess the predictive strength, stability and redundancy of candidate features."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import MODEL_INPUTS, MONTH, NUMERIC_INPUTS, TEXT_INPUTS
from holdfast.customer_base import CustomerBase
from holdfast.jobs import diagnostics
from holdfast.ml.encoders import PackageGrouper
from holdfast.operators import collinearity, drift, evidence, profiling
from holdfast.scratch import spool
from holdfast.sources.store import Store


def _load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.build_clean_segments(CustomerBase(spark, data_dir).panel)


def feature_diagnostics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit tables and return whether each feature is redundant or unstable."""
    base = CustomerBase(spark, data_dir)
    store = base.inputs.bind(Store(spark, output_dir))
    master_df = base.spooled(base.master.select(diagnostics.REQUIRED_COLUMNS))
    return diagnostics.run_diagnostics(master_df, store)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the master table's key numeric features, including exact quartiles."""
    return profiling.summarize_numeric_features(
        CustomerBase(spark, data_dir).master, diagnostics.KEY_NUMBERS
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's churn rate, weight of evidence and information value contribution."""
    return evidence.compute_woe_table(_load_segments(spark, data_dir))


def iv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the information value and strength rating of each categorical feature."""
    return evidence.compute_information_values(woe_table(spark, data_dir))


def iv_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stability of each categorical feature's information value in validation months."""
    return evidence.compute_iv_stability(_load_segments(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the highest-risk categories' churn rates between training and validation months."""
    return evidence.compute_category_drift(_load_segments(spark, data_dir))


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model input's drift (PSI) from the training data for each later month."""
    base = CustomerBase(spark, data_dir)
    inputs_df = base.spooled(base.master.select(MONTH, *MODEL_INPUTS))
    grouped_df = PackageGrouper().fit(inputs_df.filter("is_clean")).transform(inputs_df)
    renamed_df = grouped_df.withColumnRenamed("crm_package_grouped", "crm_package_name")
    return drift.compute_psi(renamed_df, TEXT_INPUTS, NUMERIC_INPUTS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute pairwise correlations of the 47 encoded candidate features."""
    clean_df = CustomerBase(spark, data_dir).master.filter("is_clean")
    return diagnostics.feature_correlations(
        spool(clean_df.select(diagnostics.CORRELATION_COLUMNS))
    )


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature pairs correlated above 0.95 and whether either feature is already dropped."""
    return collinearity.find_collinear_pairs(correlation_matrix(spark, data_dir))


def drop_justification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most correlated retained feature for each dropped feature."""
    most_correlated_df = collinearity.find_most_correlated_features(
        correlation_matrix(spark, data_dir)
    )
    return most_correlated_df.filter("is_dropped").drop("is_dropped")

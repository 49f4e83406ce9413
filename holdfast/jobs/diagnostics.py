"""Feature diagnostics: check candidate features for redundancy and instability over time."""

from pyspark.sql import DataFrame

from holdfast.columns import (
    AUDITED_FEATURES,
    BUSINESS_GROUPS,
    MODEL_INPUTS,
    MONTH,
    NUMERIC_INPUTS,
    REDUNDANT_FEATURES,
    SNAPSHOT_TEXTS,
)
from holdfast.ml.pipelines import build_mean_encoding
from holdfast.operators import collinearity, evidence, splits
from holdfast.operators.profiling import summarize_numeric_features
from holdfast.sources.store import Store

KEY_NUMBERS = [
    "label",
    "tenure_days",
    "ooc_days",
    "calls_3m_count",
    "usage_3m_avg_download",
]
CORRELATION_COLUMNS = ["label", *MODEL_INPUTS, *REDUNDANT_FEATURES]
REQUIRED_COLUMNS = [
    MONTH,
    "is_clean",
    "label",
    *SNAPSHOT_TEXTS,
    *BUSINESS_GROUPS,
    *NUMERIC_INPUTS,
    *REDUNDANT_FEATURES,
]


def feature_correlations(clean_df: DataFrame) -> DataFrame:
    """Compute the candidate feature correlations on clean rows, mean-encoding categoricals."""
    encoded_df = (
        build_mean_encoding()
        .fit(clean_df)
        .transform(clean_df)
        .selectExpr(*AUDITED_FEATURES)
    )
    return collinearity.compute_correlation_matrix(encoded_df, AUDITED_FEATURES)


def run_diagnostics(master: DataFrame, store: Store) -> DataFrame:
    """Write the audit tables and return one row per feature. Nothing is removed from `master`.

    The master table is scanned several times, so it should be stored or materialized first.
    """
    return store.table("feature_diagnostics_report", lambda: _diagnose(master, store))


def _diagnose(master: DataFrame, store: Store) -> DataFrame:
    segments = evidence.build_clean_segments(master)
    tables = store.tables(
        {
            "correlation_matrix": lambda: feature_correlations(
                master.filter("is_clean")
            ),
            "numeric_summary": lambda: summarize_numeric_features(master, KEY_NUMBERS),
            "temporal_split": splits.temporal_split(splits.clean_months(master)),
            "iv_stability": evidence.compute_iv_stability(segments),
            "category_drift": evidence.compute_category_drift(segments),
        }
    )
    corr_matrix = tables["correlation_matrix"]
    store.table("collinear_pairs", collinearity.find_collinear_pairs(corr_matrix))
    stability = tables["iv_stability"].select(
        "feature", "iv_ratio", "spearman_rho", "needs_review"
    )
    return collinearity.find_most_correlated_features(corr_matrix).join(
        stability, "feature", "left"
    )

"""Column names and the feature groups used by the models."""

CUSTOMER = "unique_customer_identifier"
MONTH = "datevalue"
GRAIN = [CUSTOMER, MONTH]

SNAPSHOT_TEXTS = ["contract_status", "technology", "sales_channel", "crm_package_name"]
SNAPSHOT_NUMBERS = [
    "tenure_days",
    "ooc_days",
    "speed",
    "line_speed",
    "contract_dd_cancels",
    "dd_cancel_60_day",
]

BUSINESS_GROUPS = ["contract_status_risk", "technology_group", "sales_channel_group"]
PACKAGE_FEATURES = ["crm_package_grouped", "package_tech", "package_bundle_type"]
CATEGORICAL_FEATURES = BUSINESS_GROUPS + PACKAGE_FEATURES

CAPPED_MEASURES = [
    "tenure_days",
    "ooc_days",
    "speed",
    "line_speed",
    "speed_gap",
    "calls_3m_csb",
    "calls_3m_avg_talk",
    "calls_3m_total_talk",
    "calls_3m_avg_hold",
    "calls_3m_total_hold",
    "usage_3m_avg_download",
    "usage_3m_avg_upload",
    "usage_3m_total_download",
    "usage_3m_total_upload",
    "usage_3m_days",
    "download_trend_mom",
    "usage_3m_download_std",
    "usage_3m_upload_std",
    "download_pct_change",
    "download_volatility_cv",
]
# These are mostly zero, so quartile-based outlier capping would remove their signal.
UNCAPPED_MEASURES = [
    "calls_3m_count",
    "calls_3m_loyalty",
    "calls_3m_tech",
    "pct_loyalty_calls",
    "calls_1m_count",
    "calls_1m_loyalty",
    "calls_1m_tech",
    "call_recency_ratio",
]
MEASURES = CAPPED_MEASURES + UNCAPPED_MEASURES
INDICATORS = [
    "contract_dd_cancels",
    "dd_cancel_60_day",
    "is_ooc",
    "has_loyalty_call",
    "is_legacy_tech",
    "is_digital_acquisition",
    "is_migrated",
    "recent_loyalty_call",
]
NUMERIC_INPUTS = MEASURES + INDICATORS
TEXT_INPUTS = ["crm_package_name", *BUSINESS_GROUPS]

# The 40 inputs become 42 features once the package name is expanded.
MODEL_INPUTS = TEXT_INPUTS + NUMERIC_INPUTS
PREPARED_FEATURES = CATEGORICAL_FEATURES + NUMERIC_INPUTS

# Variants of other features: audited for collinearity, but excluded from the models.
REDUNDANT_FEATURES = [
    "months_to_ooc",
    "tenure_years",
    "ooc_days_capped",
    "has_dd_cancel",
    "speed_underperformance",
]
AUDITED_FEATURES = PREPARED_FEATURES + REDUNDANT_FEATURES

-- uses: model_inputs, woe_encode, median_impute
WITH wide AS (
    FROM woe_encode
    JOIN median_impute USING (unique_customer_identifier, datevalue)
    JOIN (
        SELECT unique_customer_identifier, datevalue, is_clean,
               contract_dd_cancels, dd_cancel_60_day, is_ooc, has_loyalty_call,
               is_legacy_tech, is_digital_acquisition, is_migrated, recent_loyalty_call
        FROM model_inputs
    ) USING (unique_customer_identifier, datevalue)
), narrow AS (
    FROM wide UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS(* EXCLUDE (unique_customer_identifier, datevalue, is_clean))))
), fitted AS (
    SELECT feature, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM narrow WHERE is_clean GROUP BY feature
)
FROM (
    SELECT unique_customer_identifier, datevalue, feature, (x - centre) / spread AS z
    FROM narrow LEFT JOIN fitted USING (feature)
) PIVOT (any_value(z) FOR feature IN (
    'contract_status_risk', 'technology_group', 'sales_channel_group',
    'crm_package_grouped', 'package_tech', 'package_bundle_type',
    'tenure_days', 'ooc_days', 'speed', 'line_speed', 'speed_gap', 'calls_3m_csb',
    'calls_3m_avg_talk', 'calls_3m_total_talk', 'calls_3m_avg_hold', 'calls_3m_total_hold',
    'usage_3m_avg_download', 'usage_3m_avg_upload',
    'usage_3m_total_download', 'usage_3m_total_upload', 'usage_3m_days', 'download_trend_mom',
    'usage_3m_download_std', 'usage_3m_upload_std',
    'download_pct_change', 'download_volatility_cv',
    'calls_3m_count', 'calls_3m_loyalty', 'calls_3m_tech', 'pct_loyalty_calls',
    'calls_1m_count', 'calls_1m_loyalty', 'calls_1m_tech', 'call_recency_ratio',
    'contract_dd_cancels', 'dd_cancel_60_day', 'is_ooc', 'has_loyalty_call',
    'is_legacy_tech', 'is_digital_acquisition', 'is_migrated', 'recent_loyalty_call'))

-- uses: input_numbers
FROM (
    SELECT unique_customer_identifier, datevalue, feature, coalesce(x, q2) AS filled
    FROM input_numbers
) PIVOT (any_value(filled) FOR feature IN (
    'tenure_days', 'ooc_days', 'speed', 'line_speed', 'speed_gap', 'calls_3m_csb',
    'calls_3m_avg_talk', 'calls_3m_total_talk', 'calls_3m_avg_hold', 'calls_3m_total_hold',
    'usage_3m_avg_download', 'usage_3m_avg_upload',
    'usage_3m_total_download', 'usage_3m_total_upload', 'usage_3m_days', 'download_trend_mom',
    'usage_3m_download_std', 'usage_3m_upload_std',
    'download_pct_change', 'download_volatility_cv',
    'calls_3m_count', 'calls_3m_loyalty', 'calls_3m_tech', 'pct_loyalty_calls',
    'calls_1m_count', 'calls_1m_loyalty', 'calls_1m_tech', 'call_recency_ratio'))

-- uses: input_numbers
FROM (
    SELECT unique_customer_identifier, datevalue, feature,
           if(q3 > q1 AND x IS NOT NULL,
              least(greatest(x, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)), x) AS capped
    FROM input_numbers
) PIVOT (any_value(capped) FOR feature IN (
    'tenure_days', 'ooc_days', 'speed', 'line_speed', 'speed_gap', 'calls_3m_csb',
    'calls_3m_avg_talk', 'calls_3m_total_talk', 'calls_3m_avg_hold', 'calls_3m_total_hold',
    'usage_3m_avg_download', 'usage_3m_avg_upload',
    'usage_3m_total_download', 'usage_3m_total_upload', 'usage_3m_days', 'download_trend_mom',
    'usage_3m_download_std', 'usage_3m_upload_std',
    'download_pct_change', 'download_volatility_cv'))

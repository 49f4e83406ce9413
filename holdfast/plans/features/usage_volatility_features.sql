-- uses: trailing_usage, rolling_usage_features
SELECT spreads.*,
       if(usage_3m_avg_download IN (0, -1), NULL, download_trend_mom / (usage_3m_avg_download + 1))
           AS download_pct_change,
       usage_3m_download_std / nullif(usage_3m_avg_download + 1, 0) AS download_volatility_cv
FROM (
    SELECT unique_customer_identifier, datevalue,
           stddev_samp(avg_download_mbs) AS usage_3m_download_std,
           stddev_samp(avg_upload_mbs) AS usage_3m_upload_std
    FROM trailing_usage GROUP BY ALL
) AS spreads
JOIN rolling_usage_features USING (unique_customer_identifier, datevalue)

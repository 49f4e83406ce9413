-- uses: trailing_usage
SELECT unique_customer_identifier, datevalue,
       sum(coalesce(total_download_mbs, 0)) AS usage_3m_total_download,
       sum(coalesce(total_upload_mbs, 0)) AS usage_3m_total_upload,
       sum(usage_days_recorded)::BIGINT AS usage_3m_days,
       usage_3m_total_download / usage_3m_days AS usage_3m_avg_download,
       usage_3m_total_upload / usage_3m_days AS usage_3m_avg_upload,
       sum(avg_download_mbs) FILTER (ahead = 1) - sum(avg_download_mbs) FILTER (ahead = 2)
           AS download_trend_mom
FROM trailing_usage
GROUP BY 1, 2

-- uses: build_master_table
SELECT unique_customer_identifier, datevalue, is_clean,
       datevalue = max(datevalue) OVER () AS is_latest, label,
       crm_package_name, contract_status_risk, technology_group, sales_channel_group,
       tenure_days, ooc_days, speed, line_speed, speed_gap,
       calls_3m_csb, calls_3m_avg_talk, calls_3m_total_talk, calls_3m_avg_hold, calls_3m_total_hold,
       usage_3m_avg_download, usage_3m_avg_upload, usage_3m_total_download, usage_3m_total_upload,
       usage_3m_days, download_trend_mom, usage_3m_download_std, usage_3m_upload_std,
       download_pct_change, download_volatility_cv,
       calls_3m_count, calls_3m_loyalty, calls_3m_tech, pct_loyalty_calls,
       calls_1m_count, calls_1m_loyalty, calls_1m_tech, call_recency_ratio,
       contract_dd_cancels, dd_cancel_60_day, is_ooc, has_loyalty_call,
       is_legacy_tech, is_digital_acquisition, is_migrated, recent_loyalty_call
FROM build_master_table

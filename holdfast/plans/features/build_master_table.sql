-- uses: labelled_panel, package_attributes, categorical_groups, contract_speed_features
-- uses: rolling_call_features, call_recency_features
-- uses: rolling_usage_features, usage_volatility_features
SELECT * REPLACE (coalesce(contract_status, 'Missing') AS contract_status,
                  coalesce(technology, 'Missing') AS technology,
                  coalesce(sales_channel, 'Missing') AS sales_channel,
                  coalesce(crm_package_name, 'Missing') AS crm_package_name,
                  coalesce(calls_3m_count, 0) AS calls_3m_count,
                  coalesce(calls_3m_loyalty, 0) AS calls_3m_loyalty,
                  coalesce(calls_3m_tech, 0) AS calls_3m_tech,
                  coalesce(calls_3m_total_talk, 0) AS calls_3m_total_talk,
                  coalesce(calls_3m_total_hold, 0) AS calls_3m_total_hold,
                  coalesce(calls_3m_avg_talk, 0) AS calls_3m_avg_talk,
                  coalesce(calls_3m_avg_hold, 0) AS calls_3m_avg_hold)
FROM labelled_panel
JOIN package_attributes USING (unique_customer_identifier, datevalue)
JOIN categorical_groups USING (unique_customer_identifier, datevalue)
JOIN contract_speed_features USING (unique_customer_identifier, datevalue)
LEFT JOIN rolling_call_features USING (unique_customer_identifier, datevalue)
JOIN call_recency_features USING (unique_customer_identifier, datevalue)
LEFT JOIN rolling_usage_features USING (unique_customer_identifier, datevalue)
LEFT JOIN usage_volatility_features USING (unique_customer_identifier, datevalue)

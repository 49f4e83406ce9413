-- uses: labelled_panel, calls_monthly, rolling_call_features
SELECT unique_customer_identifier, datevalue,
       coalesce(call_count, 0) AS calls_1m_count,
       coalesce(call_loyalty_count, 0) AS calls_1m_loyalty,
       coalesce(call_tech_count, 0) AS calls_1m_tech,
       coalesce(call_loyalty_3m_ratio, 0) AS pct_loyalty_calls,
       calls_1m_count / (coalesce(calls_3m_count, 0) / 3 + 0.5) AS call_recency_ratio,
       coalesce(calls_3m_loyalty > 0, false)::INTEGER AS has_loyalty_call,
       (calls_1m_loyalty > 0)::INTEGER AS recent_loyalty_call
FROM labelled_panel
LEFT JOIN rolling_call_features USING (unique_customer_identifier, datevalue)
LEFT JOIN (SELECT *, (call_month + INTERVAL 1 MONTH)::DATE AS datevalue FROM calls_monthly)
    USING (unique_customer_identifier, datevalue)

-- uses: calls_monthly
SELECT unique_customer_identifier, (call_month + to_months(ahead))::DATE AS datevalue,
       sum(call_count)::BIGINT AS calls_3m_count,
       sum(total_talk_sec) AS calls_3m_total_talk,
       sum(total_hold_sec) AS calls_3m_total_hold,
       calls_3m_total_talk / calls_3m_count AS calls_3m_avg_talk,
       calls_3m_total_hold / calls_3m_count AS calls_3m_avg_hold,
       sum(call_tech_count)::BIGINT AS call_tech_3m,
       sum(call_cs_b_count)::BIGINT AS call_cs_b_3m,
       sum(call_loyalty_count)::BIGINT AS call_loyalty_3m,
       sum(call_customer_finance_count)::BIGINT AS call_customer_finance_3m,
       sum(call_fttp_count)::BIGINT AS call_fttp_3m,
       sum(call_other_count)::BIGINT AS call_other_3m,
       call_tech_3m / calls_3m_count AS call_tech_3m_ratio,
       call_cs_b_3m / calls_3m_count AS call_cs_b_3m_ratio,
       call_loyalty_3m / calls_3m_count AS call_loyalty_3m_ratio,
       call_customer_finance_3m / calls_3m_count AS call_customer_finance_3m_ratio,
       call_fttp_3m / calls_3m_count AS call_fttp_3m_ratio,
       call_other_3m / calls_3m_count AS call_other_3m_ratio,
       call_loyalty_3m AS calls_3m_loyalty,
       call_tech_3m AS calls_3m_tech,
       call_cs_b_3m AS calls_3m_csb
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM calls_monthly)
GROUP BY 1, 2

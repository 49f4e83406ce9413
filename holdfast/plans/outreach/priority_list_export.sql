-- uses: risk_tiers, build_master_table
SELECT unique_customer_identifier, churn_score, calibrated_prob, risk_tier,
       contract_status, tenure_days, ooc_days, technology, calls_3m_loyalty, calls_3m_count
FROM risk_tiers JOIN build_master_table USING (unique_customer_identifier)
WHERE datevalue = (SELECT max(datevalue) FROM build_master_table)
ORDER BY churn_score DESC, unique_customer_identifier
LIMIT 1000

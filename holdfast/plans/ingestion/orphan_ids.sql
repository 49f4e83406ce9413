SELECT source_name, unique_customer_identifier, count(*) AS n_rows
FROM (
    SELECT 'calls' AS source_name, unique_customer_identifier FROM calls
    UNION ALL SELECT 'cease', unique_customer_identifier FROM cease
    UNION ALL SELECT 'daily_usage', unique_customer_identifier FROM daily_usage
) ANTI JOIN customer_info USING (unique_customer_identifier)
WHERE unique_customer_identifier IS NOT NULL
GROUP BY ALL

WITH ids AS (
    SELECT 'customer_info' AS source_name, unique_customer_identifier AS id FROM customer_info
    UNION ALL SELECT 'calls', unique_customer_identifier FROM calls
    UNION ALL SELECT 'cease', unique_customer_identifier FROM cease
    UNION ALL SELECT 'usage_monthly', unique_customer_identifier
    FROM daily_usage GROUP BY unique_customer_identifier, date_trunc('month', calendar_date)
), checked AS (
    SELECT *, coalesce(id IN (SELECT unique_customer_identifier FROM customer_info), false) AS kept
    FROM ids
)
SELECT source_name,
       count(kept) AS rows_in,
       count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_rejected,
       count(DISTINCT id) FILTER (kept) AS customers_kept,
       count(DISTINCT id) FILTER (NOT kept) AS ids_rejected
FROM (VALUES ('customer_info'), ('calls'), ('cease'), ('usage_monthly')) AS names(source_name)
LEFT JOIN checked USING (source_name)
GROUP BY source_name

SELECT date_trunc('month', cease_placed_date)::DATE AS cease_month, count(*) AS n
FROM cease SEMI JOIN customer_info USING (unique_customer_identifier)
WHERE cease_placed_date IS NOT NULL
GROUP BY ALL

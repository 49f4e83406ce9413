SELECT call_type, count(*) AS n, n / sum(n) OVER () AS share, share < 0.01 AS is_rare
FROM calls SEMI JOIN customer_info USING (unique_customer_identifier)
GROUP BY call_type
QUALIFY call_type IS NOT NULL

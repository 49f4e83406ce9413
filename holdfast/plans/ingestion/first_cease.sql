SELECT unique_customer_identifier, min(cease_placed_date) AS first_cease_date
FROM cease SEMI JOIN customer_info USING (unique_customer_identifier)
WHERE cease_placed_date IS NOT NULL
GROUP BY ALL

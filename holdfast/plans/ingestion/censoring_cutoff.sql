SELECT max(cease_placed_date) AS max_cease_date,
       (date_trunc('month', max_cease_date - 90) - INTERVAL 1 MONTH)::DATE AS data_end,
       data_end + 90 AS window_close,
       (max_cease_date - window_close)::INTEGER AS buffer_days
FROM cease SEMI JOIN customer_info USING (unique_customer_identifier)

SELECT reason_description_insight AS reason, count(*) AS n,
       (row_number() OVER (ORDER BY n DESC, reason))::INTEGER AS reason_rank
FROM cease SEMI JOIN customer_info USING (unique_customer_identifier)
WHERE reason IS NOT NULL
GROUP BY reason
QUALIFY reason_rank <= 10

-- uses: labelled_panel
SELECT count(*) AS n_rows, count(DISTINCT unique_customer_identifier) AS n_customers,
       min(datevalue) AS first_month, max(datevalue) AS last_month,
       count(DISTINCT datevalue) AS n_months,
       avg(label) AS churn_rate, avg(label) FILTER (is_clean) AS clean_churn_rate
FROM labelled_panel

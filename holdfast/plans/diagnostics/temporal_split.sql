-- uses: split_panel
SELECT split_name, min(datevalue) AS first_month, max(datevalue) AS last_month,
       count(*) AS n, avg(label) AS churn_rate
FROM split_panel
GROUP BY ALL

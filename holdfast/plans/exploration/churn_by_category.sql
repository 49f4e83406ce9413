-- uses: labelled_panel
SELECT feature, coalesce(raw, 'Missing') AS category, count(*) AS n,
       sum(label) / count(*) AS churn_rate,
       (row_number() OVER (PARTITION BY feature ORDER BY churn_rate DESC, category))::INTEGER
           AS rate_rank,
       count(*) OVER (PARTITION BY feature) AS n_categories
FROM labelled_panel
UNPIVOT INCLUDE NULLS (raw FOR feature IN (contract_status, technology, sales_channel))
GROUP BY feature, category
QUALIFY rate_rank <= 15

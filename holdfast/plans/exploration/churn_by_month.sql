-- uses: labelled_panel
SELECT datevalue, count(*) AS n, sum(label)::BIGINT AS churners, avg(label) AS churn_rate,
       NOT bool_and(is_clean) AS is_censored,
       (SELECT avg(label) FROM labelled_panel WHERE is_clean) AS clean_churn_rate
FROM labelled_panel
GROUP BY datevalue

-- uses: model_inputs
SELECT feature, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (FROM model_inputs UNION ALL BY NAME SELECT NULL AS label)
UNPIVOT INCLUDE NULLS (x FOR feature IN (
    label, tenure_days, ooc_days, calls_3m_count, usage_3m_avg_download))
GROUP BY feature

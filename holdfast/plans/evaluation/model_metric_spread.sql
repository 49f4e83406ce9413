-- uses: monthly_model_metrics
SELECT model, count(*) AS n_months,
       avg(roc_auc) AS mean_roc_auc, stddev_samp(roc_auc) AS std_roc_auc,
       avg(average_precision) AS mean_average_precision,
       stddev_samp(average_precision) AS std_average_precision
FROM monthly_model_metrics
GROUP BY model

-- uses: panel_profile, censoring_cutoff, iv_scan
SELECT n_rows, n_customers, first_month, last_month, n_months,
       (SELECT data_end FROM censoring_cutoff) AS data_end,
       churn_rate, clean_churn_rate,
       (SELECT feature FROM iv_scan ORDER BY round(iv, 12) DESC, feature LIMIT 1) AS top_feature,
       (SELECT max(iv) FROM iv_scan) AS top_iv
FROM panel_profile

-- One row per snapshot and numeric model input, with that input's training quartiles.
-- uses: model_inputs
WITH narrow AS (
    SELECT unique_customer_identifier, datevalue, is_clean, feature, x
    FROM model_inputs UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (
        unique_customer_identifier, datevalue, is_clean, is_latest, label,
        crm_package_name, contract_status_risk, technology_group, sales_channel_group))))
)
FROM narrow LEFT JOIN (
    SELECT feature, quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3
    FROM narrow WHERE is_clean GROUP BY feature
) USING (feature)

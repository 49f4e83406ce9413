-- uses: build_master_table, model_inputs, mean_encode
WITH wide AS (
    SELECT encoded.*,
           inputs.* EXCLUDE (unique_customer_identifier, datevalue, is_clean, is_latest, label,
                             crm_package_name, contract_status_risk, technology_group,
                             sales_channel_group),
           months_to_ooc, tenure_years, ooc_days_capped, has_dd_cancel, speed_underperformance
    FROM mean_encode AS encoded
    JOIN model_inputs AS inputs USING (unique_customer_identifier, datevalue)
    JOIN build_master_table USING (unique_customer_identifier, datevalue)
    WHERE inputs.is_clean
), features AS (
    SELECT feature
    FROM (SELECT count(COLUMNS(* EXCLUDE (unique_customer_identifier, datevalue))) FROM wide)
    UNPIVOT (n FOR feature IN (COLUMNS(*)))
), filled AS (
    SELECT unique_customer_identifier, datevalue, feature,
           coalesce(x, median(x) OVER (PARTITION BY feature)) AS x
    FROM wide UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS(* EXCLUDE (unique_customer_identifier, datevalue))))
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), abs(corr(a.x, b.x)), NULL) AS abs_corr
    FROM filled AS a JOIN filled AS b USING (unique_customer_identifier, datevalue)
    WHERE a.feature < b.feature
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, abs_corr
FROM features AS a
JOIN features AS b ON a.feature < b.feature
LEFT JOIN measured ON measured.feature_a = a.feature AND measured.feature_b = b.feature

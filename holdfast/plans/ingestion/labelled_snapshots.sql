-- Every raw snapshot with its label, and whether it is at risk and clean.
-- uses: first_cease, censoring_cutoff
SELECT customer_info.* REPLACE (if(isfinite(line_speed), line_speed, NULL) AS line_speed),
       coalesce(first_cease_date - datevalue BETWEEN 1 AND 90, false)::INTEGER AS label,
       coalesce(datevalue <= (SELECT data_end FROM censoring_cutoff), false) AS is_clean,
       coalesce(datevalue < first_cease_date, true) AS at_risk
FROM customer_info LEFT JOIN first_cease USING (unique_customer_identifier)

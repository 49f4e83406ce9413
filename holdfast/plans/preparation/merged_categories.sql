-- One row per snapshot and categorical feature, with rare training categories merged.
-- uses: labelled_panel, categorical_groups, package_grouper
WITH wide AS (
    FROM labelled_panel
    JOIN categorical_groups USING (unique_customer_identifier, datevalue)
    JOIN package_grouper USING (unique_customer_identifier, datevalue)
), narrow AS (
    FROM wide UNPIVOT (raw FOR feature IN (
        contract_status_risk, technology_group, sales_channel_group,
        crm_package_grouped, package_tech, package_bundle_type))
), kept AS (
    SELECT feature, raw, raw AS category
    FROM narrow WHERE is_clean
    GROUP BY feature, raw
    QUALIFY count(*) OVER (PARTITION BY feature) <= 5
         OR 50 * count(*) >= sum(count(*)) OVER (PARTITION BY feature)
)
SELECT unique_customer_identifier, datevalue, feature, coalesce(category, 'Rare') AS category,
       if(is_clean, label, NULL) AS training_label
FROM narrow LEFT JOIN kept USING (feature, raw)

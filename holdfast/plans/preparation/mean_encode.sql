-- uses: merged_categories
FROM (
    SELECT unique_customer_identifier, datevalue, feature,
           avg(training_label) OVER (PARTITION BY feature, category) AS code
    FROM merged_categories
) PIVOT (any_value(code) FOR feature IN (
    'contract_status_risk', 'technology_group', 'sales_channel_group',
    'crm_package_grouped', 'package_tech', 'package_bundle_type'))

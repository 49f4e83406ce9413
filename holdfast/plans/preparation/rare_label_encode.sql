-- uses: merged_categories
FROM (SELECT unique_customer_identifier, datevalue, feature, category FROM merged_categories)
PIVOT (any_value(category) FOR feature IN (
    'contract_status_risk', 'technology_group', 'sales_channel_group',
    'crm_package_grouped', 'package_tech', 'package_bundle_type'))

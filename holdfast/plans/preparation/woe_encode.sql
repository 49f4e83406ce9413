-- uses: merged_categories
WITH counted AS (
    SELECT *,
           greatest(sum(training_label) OVER own, 0.5::DOUBLE) AS e,
           greatest(sum(1 - training_label) OVER own, 0.5::DOUBLE) AS n,
           nullif(sum(training_label) OVER whole, 0) AS all_e,
           nullif(sum(1 - training_label) OVER whole, 0) AS all_n
    FROM merged_categories
    WINDOW own AS (PARTITION BY feature, category), whole AS (PARTITION BY feature)
)
FROM (
    SELECT unique_customer_identifier, datevalue, feature,
           if(e + n > 1, coalesce(ln((e / all_e) / (n / all_n)), 0), 0) AS code
    FROM counted
) PIVOT (any_value(code) FOR feature IN (
    'contract_status_risk', 'technology_group', 'sales_channel_group',
    'crm_package_grouped', 'package_tech', 'package_bundle_type'))

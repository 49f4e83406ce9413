-- uses: labelled_panel, package_attributes
WITH named AS (SELECT *, coalesce(crm_package_name, 'Missing') AS package FROM labelled_panel),
kept AS (SELECT package FROM named WHERE is_clean GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT unique_customer_identifier, datevalue, package_tech, package_bundle_type,
       if(package IN (FROM kept), package, 'Other_Package') AS crm_package_grouped
FROM named JOIN package_attributes USING (unique_customer_identifier, datevalue)

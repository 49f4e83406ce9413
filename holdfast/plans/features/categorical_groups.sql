-- uses: labelled_panel
WITH grouped AS (
    SELECT *,
           CASE WHEN contract_status IN ('01 Early Contract', '02 In Contract') THEN 'in_contract'
                WHEN contract_status IN ('03 Soon to be OOC', '04 Coming OOC')
                    THEN 'approaching_ooc'
                WHEN contract_status IN ('05 Newly OOC', '06 OOC') THEN 'ooc'
                ELSE 'unknown' END AS contract_status_risk,
           CASE WHEN technology = 'MPF' THEN 'legacy'
                WHEN technology = 'FTTC' THEN 'standard_fibre'
                WHEN technology IN ('GFAST', 'FTTP') THEN 'next_gen'
                ELSE 'unknown' END AS technology_group,
           CASE WHEN sales_channel IN ('Online - Affiliate', 'Online - Search', 'Online - Ambient')
                    THEN 'Online'
                WHEN sales_channel IN ('Online - Other', 'Field', 'Outbound', 'Other') THEN 'Other'
                WHEN sales_channel = 'Migrated Customer' THEN 'Migrated_Customer'
                WHEN sales_channel IN ('Inbound', 'Partners', 'Retail', 'Webchat')
                    THEN sales_channel
                ELSE 'Unknown' END AS sales_channel_group
    FROM labelled_panel
)
SELECT unique_customer_identifier, datevalue,
       if(contract_status_risk = 'unknown', 'unknown', contract_status) AS contract_status_clean,
       contract_status_risk,
       coalesce(technology, 'Missing') AS technology_clean,
       technology_group,
       (technology_group = 'legacy')::INTEGER AS is_legacy_tech,
       sales_channel_group,
       (sales_channel_group = 'Online')::INTEGER AS is_digital_acquisition,
       (sales_channel_group = 'Migrated_Customer')::INTEGER AS is_migrated
FROM grouped

-- uses: labelled_panel
WITH named AS (
    SELECT unique_customer_identifier, datevalue,
           coalesce(crm_package_name, 'Missing') AS package,
           lower(package) AS folded,
           regexp_extract_all(folded, '[\p{L}\p{N}_]+') AS words
    FROM labelled_panel
)
SELECT unique_customer_identifier, datevalue,
       ([w FOR w IN words IF w IN ('35', '65', '150', '250', '500', '900')])[1]::DOUBLE
           AS package_speed,
       CASE WHEN 'fttp-cf' IN folded THEN 'fttp_cf'
            WHEN 'fttp-or' IN folded THEN 'fttp_or'
            WHEN 'gfast' IN folded THEN 'gfast'
            WHEN 'fttc' IN folded THEN 'fttc'
            WHEN 'mpf' IN words OR 'smpf' IN words THEN 'mpf'
            WHEN 'ips' IN words THEN 'ips'
            WHEN 'wlr' IN words THEN 'wlr'
            ELSE 'unknown' END AS package_tech,
       CASE WHEN 'tv' IN words THEN 'broadband_tv'
            WHEN 'voip' IN words THEN 'broadband_voip'
            WHEN 'voice only' IN folded THEN 'voice_only'
            WHEN 'data only' IN folded THEN 'broadband_only'
            WHEN 'call' IN folded OR 'bb with' IN folded THEN 'broadband_calls'
            WHEN 'broadband' IN folded OR 'fibre' IN folded OR 'bb' IN words THEN 'broadband_only'
            ELSE 'other' END AS package_bundle_type,
       if(package IN (SELECT package FROM named GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
          package, 'Other_Package') AS crm_package_grouped
FROM named

WITH readings AS (
    SELECT unique_customer_identifier, date_trunc('month', calendar_date)::DATE AS year_month,
           [if(regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(v AS DOUBLE)), try_cast(v AS DOUBLE), NULL)
            FOR v IN [usage_download_mbs, usage_upload_mbs]] AS volumes
    FROM daily_usage SEMI JOIN customer_info USING (unique_customer_identifier)
)
SELECT unique_customer_identifier, year_month,
       avg(volumes[1]) AS avg_download_mbs, avg(volumes[2]) AS avg_upload_mbs,
       sum(volumes[1]) AS total_download_mbs, sum(volumes[2]) AS total_upload_mbs,
       count(*) AS usage_days_recorded
FROM readings
GROUP BY ALL

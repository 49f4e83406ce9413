-- uses: labelled_panel, categorical_groups, first_cease
WITH clean AS (
    FROM labelled_panel JOIN categorical_groups USING (unique_customer_identifier, datevalue)
    WHERE is_clean
), entries AS (
    FROM clean WHERE tenure_days >= 0
    QUALIFY datevalue = min(datevalue) OVER (PARTITION BY unique_customer_identifier)
), exits AS (
    SELECT unique_customer_identifier, label = 1 AS leaves,
           if(leaves, first_cease_date, datevalue + 90) AS exit_date
    FROM clean LEFT JOIN first_cease USING (unique_customer_identifier)
    QUALIFY datevalue = max(datevalue) OVER (PARTITION BY unique_customer_identifier)
), spells AS (
    SELECT unnest([sales_channel_group, 'All']) AS channel, tenure_days AS entry_tenure,
           tenure_days + (exit_date - datevalue) AS exit_tenure, leaves
    FROM entries JOIN exits USING (unique_customer_identifier)
), departures AS (
    SELECT channel, exit_tenure AS tenure_days, count(*) AS leavers
    FROM spells WHERE leaves GROUP BY ALL
), risk_sets AS (
    SELECT channel AS sales_channel_group, tenure_days, count(*) AS at_risk, leavers
    FROM departures JOIN spells USING (channel)
    WHERE entry_tenure < tenure_days AND tenure_days <= exit_tenure
    GROUP BY ALL
)
SELECT *, product(1 - leavers / at_risk) OVER (
              PARTITION BY sales_channel_group ORDER BY tenure_days) AS survival
FROM risk_sets

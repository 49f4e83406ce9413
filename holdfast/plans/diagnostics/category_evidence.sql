-- Weight of evidence per category: over all clean rows, and on each side of the split.
-- uses: split_panel, categorical_groups, package_attributes
WITH wide AS (
    SELECT *, unnest(['all', split_name]) AS side
    FROM split_panel
    JOIN categorical_groups USING (unique_customer_identifier, datevalue)
    JOIN package_attributes USING (unique_customer_identifier, datevalue)
), counts AS (
    SELECT side, feature, category, count(*) AS n, sum(label)::BIGINT AS events
    FROM wide UNPIVOT (category FOR feature IN (
        contract_status_risk, technology_group, sales_channel_group,
        crm_package_grouped, package_tech, package_bundle_type))
    GROUP BY ALL
), shares AS (
    SELECT *,
           (events + 0.5)::DOUBLE / (sum(events) OVER w + 0.5 * count(*) OVER w) AS p,
           (n - events + 0.5)::DOUBLE / (sum(n - events) OVER w + 0.5 * count(*) OVER w) AS q
    FROM counts
    WINDOW w AS (PARTITION BY side, feature)
)
SELECT side, feature, category, n, events, events / n AS mean_target,
       ln(q / p) AS woe, (q - p) * woe AS iv_contrib
FROM shares

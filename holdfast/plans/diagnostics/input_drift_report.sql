-- uses: model_inputs, input_numbers, package_grouper
WITH numbers AS (SELECT datevalue, is_clean, feature, round(x, 6) AS x FROM input_numbers),
edges AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted
          FROM numbers WHERE is_clean AND x IS NOT NULL GROUP BY feature)
), texts AS (
    SELECT datevalue, is_clean, crm_package_grouped AS crm_package_name,
           contract_status_risk, technology_group, sales_channel_group
    FROM model_inputs JOIN package_grouper USING (unique_customer_identifier, datevalue)
), binned AS (
    SELECT datevalue, is_clean, feature,
           if(x IS NULL, NULL, coalesce(len([e FOR e IN edges IF e < x]), 0))::VARCHAR AS bin
    FROM numbers LEFT JOIN edges USING (feature)
    UNION ALL
    FROM texts UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE (datevalue, is_clean))))
), sides AS (
    SELECT recent, feature, bin,
           count(*) FILTER (is_clean) AS trained, count(*) FILTER (NOT is_clean) AS seen
    FROM binned JOIN (SELECT DISTINCT datevalue AS recent FROM model_inputs WHERE NOT is_clean)
         ON is_clean OR datevalue = recent
    GROUP BY ALL
), shares AS (
    SELECT *, (trained + 0.5) / (sum(trained) OVER w + count(*) OVER w / 2) AS p,
           (seen + 0.5) / (sum(seen) OVER w + count(*) OVER w / 2) AS q
    FROM sides WINDOW w AS (PARTITION BY recent, feature)
)
SELECT recent AS datevalue, feature, sum(seen)::BIGINT AS n, sum((q - p) * ln(q / p)) AS psi,
       sum(if(bin IS NULL, seen, 0)) / sum(seen) AS null_share,
       sum(if(bin IS NULL, trained, 0)) / sum(trained) AS train_null_share
FROM shares
GROUP BY ALL HAVING sum(trained) > 0

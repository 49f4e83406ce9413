-- uses: snapshot_numbers
WITH boxes AS (
    SELECT feature, label, count(*) AS n, avg(x) AS mean_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM snapshot_numbers WHERE x IS NOT NULL GROUP BY ALL
)
SELECT feature, label, n, mean_value, q1, q2, q3,
       min(least(x, q1)) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(greatest(x, q3)) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM boxes JOIN snapshot_numbers USING (feature, label)
GROUP BY ALL

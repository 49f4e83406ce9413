WITH clipped AS (
    SELECT 'tenure_days' AS feature, 50 AS bins, least(greatest(tenure_days, 0), 6000) AS x
    FROM customer_info WHERE tenure_days IS NOT NULL
    UNION ALL
    SELECT 'ooc_days', 60, least(greatest(ooc_days, -400), 500)
    FROM customer_info WHERE ooc_days IS NOT NULL
), spans AS (
    SELECT feature, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           greatest(max(x) - min(x), 1) AS span
    FROM clipped GROUP BY feature, bins
)
SELECT feature, i::INTEGER AS bin_no,
       lo + span * i / bins AS bin_low, lo + span * (i + 1) / bins AS bin_high,
       count(*) FILTER ((x - lo) * bins >= span * i
                        AND ((x - lo) * bins < span * (i + 1) OR i = bins - 1)) AS n
FROM (SELECT *, unnest(range(bins)) AS i FROM spans) JOIN clipped USING (feature, bins)
GROUP BY ALL

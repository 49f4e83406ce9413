-- The isotonic map, fitted on all rows and on the earlier half. Each step pools every run of
-- neighbouring blocks whose churn rates fail to rise, until none is left. A knot below all
-- scores carries the first level, so that any score finds a knot at or below it.
-- uses: champion_halves
WITH RECURSIVE pooling AS (
    SELECT fit, 0 AS step, score AS lo, score AS hi, count(*) AS n, sum(label)::BIGINT AS k
    FROM (SELECT *, unnest(if(earlier, ['all', 'earlier'], ['all'])) AS fit FROM champion_halves)
    GROUP BY fit, score
    UNION ALL
    SELECT fit, step + 1, min(lo), max(hi), sum(n)::BIGINT, sum(k)::BIGINT
    FROM (
        SELECT *, sum(rises::INTEGER) OVER (PARTITION BY fit ORDER BY lo) AS block
        FROM (
            SELECT *, coalesce(k * lag(n) OVER w > lag(k) OVER w * n, true) AS rises
            FROM pooling WINDOW w AS (PARTITION BY fit ORDER BY lo)
        )
        QUALIFY NOT bool_and(rises) OVER (PARTITION BY fit)
    )
    GROUP BY fit, step, block
), blocks AS (
    FROM pooling QUALIFY step = max(step) OVER (PARTITION BY fit)
), knots AS (
    SELECT fit, unnest([lo, hi]) AS x, k / n AS y FROM blocks
    UNION SELECT fit, -1, min(k / n) FROM blocks GROUP BY fit
)
SELECT *, coalesce((lead(y) OVER w - y) / (lead(x) OVER w - x), 0) AS slope
FROM knots
WINDOW w AS (PARTITION BY fit ORDER BY x)

-- Each model's metrics overall, per month and per contract band. The ROC area is from rank sums.
-- uses: banded_predictions
WITH scoped AS (
    SELECT *, if(scope = 'month', datevalue, NULL) AS in_month,
           if(scope = 'band', contract_status_risk, NULL) AS in_band
    FROM (SELECT *, unnest(['all', 'month', 'band']) AS scope FROM banded_predictions)
), ranked AS (
    SELECT *,
           (rank() OVER (w ORDER BY score) + count(*) OVER (w ORDER BY score)) / 2 AS mid_rank,
           avg(label) OVER (w ORDER BY score DESC) AS precision_here,
           row_number() OVER (w ORDER BY score DESC, unique_customer_identifier, datevalue)
               <= (count(*) OVER w + 9) // 10 AS in_top_decile
    FROM scoped
    WINDOW w AS (PARTITION BY model, scope, in_month, in_band)
)
SELECT model, scope, in_month, in_band, count(*) AS n, sum(label)::BIGINT AS churners,
       (sum(label * mid_rank) - churners * (churners + 1) / 2)
           / nullif(churners * (n - churners), 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision,
       avg(in_top_decile::INTEGER) FILTER (label = 1) AS top_decile_gain
FROM ranked
GROUP BY model, scope, in_month, in_band

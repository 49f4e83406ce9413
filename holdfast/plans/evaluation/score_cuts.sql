-- What each model flags at each of its distinct scores.
-- uses: pooled_predictions
SELECT DISTINCT model, score AS threshold,
       count(*) OVER (w ORDER BY score DESC) AS flagged,
       sum(label) OVER (w ORDER BY score DESC) AS hits,
       sum(label) OVER w AS churners, sum(1 - label) OVER w AS stayers
FROM pooled_predictions
WINDOW w AS (PARTITION BY model)

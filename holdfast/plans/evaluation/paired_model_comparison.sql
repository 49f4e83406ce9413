-- uses: pooled_predictions
WITH sides AS (
    SELECT a.model AS model_a, b.model AS model_b, unique_customer_identifier, datevalue, label,
           unnest(['a', 'b']) AS side, unnest([a.score, b.score]) AS own_score
    FROM pooled_predictions a
    JOIN pooled_predictions b USING (unique_customer_identifier, datevalue, label)
    WHERE a.model < b.model
), counted AS (
    -- The rows of the other label that score lower, ties counting half.
    SELECT *, rank() OVER (model ORDER BY own_score) - rank() OVER (own_label ORDER BY own_score)
              + count(*) OVER (model ORDER BY own_score)
              - count(*) OVER (own_label ORDER BY own_score) AS twice_lower,
           count(*) OVER own_label AS alike, nullif(count(*) OVER model - alike, 0) AS unlike,
           abs(1 - label - twice_lower / 2 / unlike) AS placement
    FROM sides
    WINDOW model AS (PARTITION BY model_a, model_b, side),
           own_label AS (PARTITION BY model_a, model_b, side, label)
), placed AS (
    SELECT model_a, model_b, unique_customer_identifier, datevalue, label, alike,
           max(placement) FILTER (side = 'a') AS under_a,
           max(placement) FILTER (side = 'b') AS under_b
    FROM counted GROUP BY ALL
), areas AS (
    SELECT model_a, model_b, avg(under_a) FILTER (label = 1) AS auc_a,
           avg(under_b) FILTER (label = 1) AS auc_b
    FROM placed GROUP BY ALL
), totals AS (
    SELECT model_a, model_b, auc_a, auc_b, unique_customer_identifier, count(*) AS months,
           sum((under_a - under_b - (auc_a - auc_b)) / alike) AS influence
    FROM placed JOIN areas USING (model_a, model_b) GROUP BY ALL
)
SELECT model_a, model_b, sum(months)::BIGINT AS n, count(*) AS customers, auc_a, auc_b,
       auc_a - auc_b AS auc_diff,
       sqrt(customers / nullif(customers - 1, 0) * sum(influence * influence)) AS std_error,
       abs(auc_diff) > 1.96 * std_error AS significant
FROM totals GROUP BY model_a, model_b, auc_a, auc_b

-- uses: correlation_matrix, dropped_features
SELECT *,
       feature_a IN (FROM dropped_features) OR feature_b IN (FROM dropped_features) AS has_dropped
FROM correlation_matrix
WHERE abs_corr > 0.95

-- uses: correlation_matrix, dropped_features, iv_stability
WITH directed AS (
    SELECT feature_a AS feature, feature_b AS partner, abs_corr FROM correlation_matrix
    UNION ALL SELECT feature_b, feature_a, abs_corr FROM correlation_matrix
), leaders AS (
    FROM directed
    WHERE partner NOT IN (FROM dropped_features)
    QUALIFY abs_corr >= max(abs_corr) OVER (PARTITION BY feature) - 1e-9
)
SELECT feature, feature IN (FROM dropped_features) AS is_dropped, partner, abs_corr,
       iv_ratio, spearman_rho, needs_review
FROM (SELECT DISTINCT feature FROM directed)
LEFT JOIN (SELECT DISTINCT ON (feature) * FROM leaders ORDER BY feature, partner) USING (feature)
LEFT JOIN iv_stability USING (feature)

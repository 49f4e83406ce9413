-- uses: category_evidence, feature_evidence
WITH shared AS (
    SELECT feature, t.mean_target AS a, v.mean_target AS b
    FROM category_evidence AS t JOIN category_evidence AS v USING (feature, category)
    WHERE t.side = 'train' AND v.side = 'validation'
), ranked AS (
    SELECT feature,
           rank() OVER (PARTITION BY feature ORDER BY a)
               + (count(*) OVER (PARTITION BY feature, a) - 1) / 2 AS rank_a,
           rank() OVER (PARTITION BY feature ORDER BY b)
               + (count(*) OVER (PARTITION BY feature, b) - 1) / 2 AS rank_b
    FROM shared
), agreement AS (
    SELECT feature, nullif(corr(rank_a, rank_b), 'NaN') AS spearman_rho FROM ranked GROUP BY feature
)
SELECT feature, t.n_categories, t.iv AS iv_train, v.iv AS iv_val,
       if(t.iv > 0, v.iv / t.iv, NULL) AS iv_ratio, spearman_rho,
       t.band AS band_train, v.band AS band_val,
       coalesce(round(iv_ratio, 9) < 0.5 OR round(spearman_rho, 9) < 0.7, false) AS needs_review
FROM feature_evidence AS t
JOIN feature_evidence AS v USING (feature)
LEFT JOIN agreement USING (feature)
WHERE t.side = 'train' AND v.side = 'validation'

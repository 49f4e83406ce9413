-- Information value per feature: over all clean rows, and on each side of the split.
-- uses: category_evidence
SELECT side, feature, sum(iv_contrib) AS iv,
       CASE WHEN iv < 0.02 THEN 'not predictive' WHEN iv < 0.10 THEN 'weak'
            WHEN iv < 0.30 THEN 'medium' WHEN iv < 0.50 THEN 'strong'
            ELSE 'suspicious' END AS band,
       count(*) AS n_categories
FROM category_evidence
GROUP BY side, feature

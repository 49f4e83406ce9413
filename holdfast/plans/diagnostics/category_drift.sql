-- uses: category_evidence
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY t.mean_target DESC, category))::INTEGER
           AS rate_rank,
       t.mean_target AS train_rate, v.mean_target AS val_rate
FROM (FROM category_evidence WHERE side = 'train') AS t
LEFT JOIN (FROM category_evidence WHERE side = 'validation') AS v USING (feature, category)
QUALIFY rate_rank <= 12

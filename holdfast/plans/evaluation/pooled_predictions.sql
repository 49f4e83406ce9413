-- uses: labelled_panel
SELECT model, unique_customer_identifier, datevalue, label, max(score) AS score
FROM model_scores JOIN labelled_panel USING (unique_customer_identifier, datevalue)
WHERE is_clean AND isfinite(score) AND score BETWEEN 0 AND 1
GROUP BY ALL

-- The exact tier, within its month, of each snapshot with a usable champion score.
-- uses: labelled_panel
WITH scored AS (
    SELECT unique_customer_identifier, datevalue, max(score) AS churn_score
    FROM labelled_panel JOIN model_scores USING (unique_customer_identifier, datevalue)
    WHERE model = 'champion' AND isfinite(score) AND score BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT *,
       (rank() OVER w + count(*) OVER w) / 2 / count(*) OVER (PARTITION BY datevalue) AS score_pct,
       CASE WHEN score_pct <= 0.70 THEN 'P4 Monitor' WHEN score_pct <= 0.90 THEN 'P3 Email/SMS'
            WHEN score_pct <= 0.97 THEN 'P2 Outbound' ELSE 'P1 Call first' END AS risk_tier
FROM scored
WINDOW w AS (PARTITION BY datevalue ORDER BY churn_score)

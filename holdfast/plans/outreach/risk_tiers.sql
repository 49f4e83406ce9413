-- uses: current_tiers, isotonic_knots
SELECT unique_customer_identifier, churn_score, score_pct,
       y + slope * (churn_score - x) AS calibrated_prob, risk_tier
FROM current_tiers ASOF LEFT JOIN (FROM isotonic_knots WHERE fit = 'all') ON churn_score >= x

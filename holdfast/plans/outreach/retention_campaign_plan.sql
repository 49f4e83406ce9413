-- uses: risk_tiers, threshold_sweep
WITH cheapest AS (
    SELECT save_percent,
           first(threshold ORDER BY business_cost + 3 * (100 - save_percent) * tp, threshold)
               AS threshold
    FROM threshold_sweep, (VALUES (15), (30), (100)) AS rates(save_percent)
    GROUP BY save_percent
)
SELECT save_percent, unique_customer_identifier, churn_score, calibrated_prob, risk_tier, threshold,
       churn_score >= threshold AS contact, 300 * calibrated_prob AS cost_if_left,
       6 * (1 - calibrated_prob) + 3 * (100 - save_percent) * calibrated_prob AS cost_if_contacted
FROM risk_tiers, cheapest

-- uses: champion_predictions, isotonic_knots
SELECT score, count(*) AS n, sum(label)::BIGINT AS churners, y AS calibrated_prob
FROM champion_predictions ASOF JOIN (FROM isotonic_knots WHERE fit = 'all') ON score >= x
GROUP BY ALL

-- uses: ranking_quality
SELECT model, in_band AS contract_status_risk, n, churners,
       roc_auc, average_precision, top_decile_gain
FROM ranking_quality
WHERE scope = 'band'

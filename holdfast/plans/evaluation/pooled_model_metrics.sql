-- uses: ranking_quality
SELECT model, n, churners, roc_auc, average_precision FROM ranking_quality WHERE scope = 'all'

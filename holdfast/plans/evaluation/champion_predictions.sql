-- uses: pooled_predictions
FROM pooled_predictions WHERE model = 'champion'

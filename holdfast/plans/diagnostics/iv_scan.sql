-- uses: feature_evidence
SELECT * EXCLUDE (side) FROM feature_evidence WHERE side = 'all'

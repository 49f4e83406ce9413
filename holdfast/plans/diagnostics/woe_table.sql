-- uses: category_evidence
SELECT * EXCLUDE (side) FROM category_evidence WHERE side = 'all'

-- The clean rows, each with its side of the split by time.
-- uses: labelled_panel
SELECT *, if(dense_rank() OVER (ORDER BY datevalue DESC) <= 3, 'validation', 'train') AS split_name
FROM labelled_panel
WHERE is_clean

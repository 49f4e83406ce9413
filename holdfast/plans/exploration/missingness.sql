-- uses: snapshot_numbers
SELECT feature AS column_name, count(*) - count(x) AS n_missing,
       round_even(10000 * n_missing / count(*), 0) / 100 AS pct_missing
FROM snapshot_numbers
GROUP BY feature
HAVING n_missing > 0

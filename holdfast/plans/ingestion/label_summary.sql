-- uses: labelled_snapshots
SELECT count(*) FILTER (NOT at_risk) AS rows_removed,
       count(*) FILTER (at_risk) AS rows_kept,
       avg(label) FILTER (at_risk) AS churn_rate,
       count(*) FILTER (at_risk AND is_clean) AS clean_rows,
       avg(label) FILTER (at_risk AND is_clean) AS clean_churn_rate
FROM labelled_snapshots

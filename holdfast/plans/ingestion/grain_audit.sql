-- uses: labelled_snapshots
WITH versions AS (SELECT *, count(*) AS copies FROM labelled_snapshots WHERE at_risk GROUP BY ALL)
SELECT coalesce(sum(copies), 0)::BIGINT AS rows_in,
       rows_in - count(*) AS exact_duplicates,
       count(*) - count(DISTINCT (unique_customer_identifier, datevalue)) AS conflicting_rows,
       count(*) - conflicting_rows AS unique_rows
FROM versions

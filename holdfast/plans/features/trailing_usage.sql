-- Each month of usage, once for each of the three snapshot months that look back on it.
-- uses: usage_monthly
SELECT *, (year_month + to_months(ahead))::DATE AS datevalue
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM usage_monthly WHERE year_month IS NOT NULL)

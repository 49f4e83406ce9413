-- uses: monthly_tiers, first_cease
WITH steps AS (
    SELECT datevalue AS from_month, lead(datevalue) OVER (ORDER BY datevalue) AS to_month
    FROM (SELECT DISTINCT datevalue FROM monthly_tiers)
    QUALIFY to_month IS NOT NULL
), moves AS (
    SELECT from_month, to_month, unique_customer_identifier,
           max(risk_tier) FILTER (datevalue = from_month) AS before,
           max(risk_tier) FILTER (datevalue = to_month) AS after
    FROM steps JOIN monthly_tiers ON datevalue IN (from_month, to_month)
    GROUP BY ALL
), counted AS (
    SELECT from_month, to_month, coalesce(before, 'unscored') AS from_tier,
           coalesce(after, if(first_cease_date <= to_month, 'ceased', 'unscored')) AS to_tier,
           count(*) AS customers
    FROM moves LEFT JOIN first_cease USING (unique_customer_identifier)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_month, from_tier) AS share FROM counted

SELECT feature, category, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS share
FROM customer_info UNPIVOT (category FOR feature IN (contract_status, technology))
GROUP BY feature, category

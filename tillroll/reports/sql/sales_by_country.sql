SELECT country, CAST(sum(amount) AS DECIMAL(20, 0)) AS monto
FROM ${approved_sales}
GROUP BY country
ORDER BY monto DESC NULLS LAST

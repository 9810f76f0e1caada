SELECT CAST("timestamp" AS DATE) AS sale_date, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_sold
FROM ${silver_transactions_clean}
GROUP BY sale_date
ORDER BY sale_date DESC NULLS LAST

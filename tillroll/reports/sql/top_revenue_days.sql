SELECT CAST("timestamp" AS DATE) AS fecha, CAST(sum(amount) AS DECIMAL(20, 2)) AS ingresos
FROM ledger_transactions
WHERE declined = 0
GROUP BY ALL
ORDER BY ingresos DESC NULLS LAST, fecha NULLS FIRST
LIMIT 5

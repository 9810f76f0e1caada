SELECT *
FROM ${silver_transactions_recent}
WHERE CAST("timestamp" AS DATE) >= DATE '2025-01-15' - 30

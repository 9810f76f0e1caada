SELECT *, CAST("timestamp" AS DATE) AS sale_date FROM ${silver_transactions_recent}

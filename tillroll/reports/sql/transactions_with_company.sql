SELECT company_name, country, amount, CAST("timestamp" AS DATE) AS fecha
FROM ${silver_transactions_clean} JOIN companies_raw ON id = business_id

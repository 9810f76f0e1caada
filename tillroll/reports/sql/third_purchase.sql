WITH clean AS ${silver_transactions_clean}
SELECT * FROM ${third_purchases(clean)}

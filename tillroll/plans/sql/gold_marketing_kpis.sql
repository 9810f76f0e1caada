SELECT
    company_name,
    phone,
    country,
    ${mean_in_cents(amount)} AS avg_purchase_amount,
    if(avg_purchase_amount > 260, 'Premium', 'Standard') AS client_tier
FROM ${silver_transactions_clean} JOIN companies_raw ON id = business_id
GROUP BY company_name, phone, country
ORDER BY client_tier, avg_purchase_amount DESC

WITH sales AS (SELECT *, if(declined = 0, amount, NULL) AS approved FROM ledger_transactions)
SELECT
    company.id AS company_id,
    company_name,
    country,
    count(sales.id) AS transaction_count,
    count(*) FILTER (declined = 0) AS approved_count,
    CAST(sum(approved) AS DECIMAL(20, 2)) AS approved_total,
    ${mean_in_cents(approved)} AS approved_avg,
    coalesce(
        sum(approved) * (SELECT count(approved) FROM sales)
        > count(approved) * (SELECT sum(approved) FROM sales),
        false
    ) AS above_average,
    if(${mean_in_cents(amount)} > 260, 'Premium', 'Standard') AS client_tier
FROM ledger_companies AS company LEFT JOIN sales ON business_id = company.id
GROUP BY company.id, company_name, country

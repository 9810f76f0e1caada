WITH overall AS (
    SELECT sum(amount) AS total, count(amount) AS amounts
    FROM ledger_transactions
    WHERE declined = 0
)
SELECT company_name
FROM ${approved_sales}
WHERE amount * (SELECT amounts FROM overall) > (SELECT total FROM overall)
GROUP BY business_id, company_name

WITH overall AS (
    SELECT sum(amount) AS total, count(amount) AS amounts
    FROM ledger_transactions
    WHERE declined = 0
)
SELECT company_name
FROM ${approved_sales}
GROUP BY business_id, company_name
HAVING sum(amount) * (SELECT amounts FROM overall) > count(amount) * (SELECT total FROM overall)

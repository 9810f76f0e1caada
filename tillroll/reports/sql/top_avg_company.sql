SELECT business_id AS id, company_name, ${mean_in_cents(amount)} AS avg_ventas
FROM ${approved_sales}
GROUP BY business_id, company_name
ORDER BY avg_ventas DESC NULLS LAST, business_id
LIMIT 1

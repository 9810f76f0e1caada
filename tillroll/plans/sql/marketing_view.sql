SELECT company_name, phone, country, ${mean_in_cents(amount)} AS avg_amount
FROM ${approved_sales}
GROUP BY business_id, company_name, phone, country
ORDER BY avg_amount DESC NULLS LAST

SELECT company_name, phone, country, CAST("timestamp" AS DATE) AS "date", amount
FROM ${approved_sales}
WHERE "date" IN ('2015-04-29', '2018-07-20', '2024-03-13') AND amount BETWEEN 350 AND 400
ORDER BY amount DESC

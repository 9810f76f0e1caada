SELECT company_name AS nombre_empresa, country AS pais, fecha
FROM ${transactions_with_company}
WHERE fecha IN ('2015-04-29', '2018-07-20', '2024-03-13') AND amount BETWEEN 100 AND 200

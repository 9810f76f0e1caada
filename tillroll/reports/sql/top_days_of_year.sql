SELECT sale_date AS fecha, total_sold AS total_ingresos
FROM ${gold_daily_sales}
WHERE year(sale_date) = 2021
ORDER BY total_sold DESC, sale_date
LIMIT 5

-- The total since 1 January in a relation of daily totals.
SELECT
    sale_date AS data_venda,
    total_sold AS vendes_avui,
    CAST(sum(total_sold) OVER year_so_far AS DECIMAL(20, 2)) AS vendes_ytd
FROM :value
WHERE sale_date IS NOT NULL
WINDOW year_so_far AS (PARTITION BY year(sale_date) ORDER BY sale_date)

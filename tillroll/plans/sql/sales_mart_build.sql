WITH days AS (
    SELECT
        sale_date,
        count(*) AS transaction_count,
        CAST(sum(amount) AS DECIMAL(20, 2)) AS total_sold
    FROM ${gold_fact_optimized}
    GROUP BY sale_date
),
fact AS ${gold_fact_optimized},
lines AS (
    SELECT sale_date, count(*) AS line_count, sum(round(price * 1.21, 2)) AS taxed
    FROM ${basket_pieces(fact)} JOIN ${silver_products_clean} ON product_id = entry
    GROUP BY sale_date
)
SELECT
    days.*,
    coalesce(line_count, 0) AS line_count,
    CAST(coalesce(taxed, 0) AS DECIMAL(20, 2)) AS total_tax_inc
FROM days LEFT JOIN lines USING (sale_date)

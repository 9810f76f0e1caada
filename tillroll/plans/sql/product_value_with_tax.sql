SELECT *, CAST(total_sold * round(price * 1.21, 2) AS DECIMAL(20, 2)) AS taxed_value
FROM ${gold_product_ranking}

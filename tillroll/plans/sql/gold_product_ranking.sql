SELECT product_id, name, price, colour, count(entry) AS total_sold
FROM (SELECT DISTINCT product_id, name, price, colour FROM ${silver_products_clean})
LEFT JOIN ${basket_pieces(transactions_raw)} ON entry = product_id
GROUP BY ALL
ORDER BY total_sold DESC

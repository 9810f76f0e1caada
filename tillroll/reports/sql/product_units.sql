SELECT product.id, product_name, count(*) AS veces_vendido
FROM (SELECT DISTINCT id, product_name FROM products_raw) AS product
JOIN ${basket_pieces(ledger_transactions)} ON entry = product.id
GROUP BY ALL
ORDER BY veces_vendido DESC

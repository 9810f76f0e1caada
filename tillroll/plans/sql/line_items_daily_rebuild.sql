SELECT *, CAST(round(product_price * 1.21, 2) AS DECIMAL(11, 2)) AS product_price_tax_inc
FROM ${gold_line_items}

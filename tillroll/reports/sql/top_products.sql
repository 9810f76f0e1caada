SELECT product_name, count(*) AS cant_vendes
FROM ${gold_line_items}
GROUP BY ALL
ORDER BY cant_vendes DESC, product_name NULLS FIRST
LIMIT 5

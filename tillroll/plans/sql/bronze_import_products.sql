SELECT
    id,
    nullif(COLUMNS(['product_name', 'price', 'colour']), ''),
    weight,
    nullif(warehouse_id, '') AS warehouse_id
FROM products_raw

SELECT
    id AS product_id,
    product_name AS name,
    TRY_CAST(regexp_replace(warehouse_id, '[^0-9]', '', 'g') AS BIGINT) AS warehouse_id,
    ${money(bare_price)} AS price,
    colour,
    weight
FROM (SELECT *, regexp_replace(price, '[$€£]', '', 'g') AS bare_price FROM products_raw)

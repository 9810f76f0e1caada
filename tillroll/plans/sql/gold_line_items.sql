WITH clean AS ${silver_transactions_clean}
SELECT
    transaction_id,
    CAST("timestamp" AS DATE) AS dates,
    amount AS total_ticket,
    product_id AS product_sku,
    name AS product_name,
    price AS product_price
FROM ${basket_pieces(clean)} JOIN ${silver_products_clean} ON product_id = entry

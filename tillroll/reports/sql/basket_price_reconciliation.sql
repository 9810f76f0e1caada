WITH prices AS (
    SELECT product_id, max(price) AS price FROM ${silver_products_clean} GROUP BY product_id
)
SELECT
    id,
    amount,
    count(*) AS item_count,
    CAST(sum(price) AS DECIMAL(20, 2)) AS list_total,
    CAST(amount - sum(price) AS DECIMAL(20, 2)) AS difference
FROM ${basket_pieces(ledger_transactions)} LEFT JOIN prices ON product_id = entry
WHERE declined = 0 AND entry IS NOT NULL
GROUP BY id, amount
HAVING bool_and(price IS NOT NULL) AND amount <> sum(price)

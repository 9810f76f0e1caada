WITH RECURSIVE items AS (
    SELECT DISTINCT id, entry FROM ${basket_pieces(ledger_transactions)} WHERE entry IS NOT NULL
),
sizes AS (SELECT count(DISTINCT id) AS baskets, greatest(5, 0.002 * baskets) AS needed FROM items),
held (id, products) AS (
    SELECT id, [entry] FROM items
    UNION ALL
    SELECT id, list_append(products, entry)
    FROM held JOIN items USING (id)
    WHERE entry > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, entry) >= (SELECT needed FROM sizes)
)
SELECT
    array_to_string(products, ',') AS product_set,
    CAST(len(products) AS INT) AS set_size,
    count(*) AS basket_count,
    count(*) / (SELECT baskets FROM sizes) AS support
FROM held
WHERE len(products) > 1
GROUP BY products

SELECT
    CAST(len(string_split(product_ids, ',')) AS INT) AS piece_count,
    count(*) AS basket_count,
    CAST(max(strlen(product_ids)) AS INT) AS max_bytes
FROM transactions_raw
WHERE product_ids IS NOT NULL
GROUP BY piece_count
ORDER BY piece_count

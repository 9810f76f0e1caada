SELECT
    piece,
    CASE
        WHEN piece = '' THEN 'empty'
        WHEN entry IS NULL THEN 'not_a_number'
        ELSE 'unknown_product'
    END AS reason,
    count(*) AS occurrences,
    count(DISTINCT ticket) AS transaction_rows
FROM ${basket_pieces(transactions_raw)} ANTI JOIN products_raw ON products_raw.id = entry
GROUP BY piece, entry

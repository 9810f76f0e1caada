SELECT id AS transaction_id, CAST(item_position AS INT) AS item_position, entry AS product_id
FROM ${basket_pieces(ledger_transactions)}
WHERE entry IS NOT NULL

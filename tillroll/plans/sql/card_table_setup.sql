SELECT card_id, count(*) AS transaction_count, min(id) AS first_transaction_id
FROM ledger_transactions
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM ledger_cards)
GROUP BY card_id

SELECT
    card_id,
    status,
    first(id ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS last_transaction_id
FROM ${card_status_table} JOIN ledger_transactions USING (card_id)
GROUP BY card_id, status

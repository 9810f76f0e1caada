SELECT *
FROM ledger_transactions
ANTI JOIN (SELECT id FROM transaction_changes WHERE change_type = 'delete') USING (id)

${column_listing(ledger_transactions)}
UNION ALL ${column_listing(ledger_companies)}
UNION ALL ${column_listing(ledger_cards)}

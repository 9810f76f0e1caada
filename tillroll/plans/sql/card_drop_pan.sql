SELECT * EXCLUDE (pan) FROM ledger_cards

SELECT * FROM ${card_statuses(ledger_transactions)}

SELECT * FROM ledger_transactions WHERE (declined = 1 AND "timestamp" < '2018-01-01') IS NOT TRUE

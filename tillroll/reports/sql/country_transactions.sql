SELECT *
FROM ledger_transactions
SEMI JOIN ledger_companies AS company ON company.id = business_id AND country = 'Germany'

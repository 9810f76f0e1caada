SELECT * FROM ledger_companies AS company SEMI JOIN ledger_transactions ON business_id = company.id

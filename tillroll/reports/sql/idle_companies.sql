SELECT company_name
FROM ledger_companies AS company ANTI JOIN ledger_transactions ON business_id = company.id

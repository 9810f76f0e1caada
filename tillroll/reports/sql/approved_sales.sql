SELECT sale.*, company.* EXCLUDE (id)
FROM ledger_transactions AS sale JOIN ledger_companies AS company ON company.id = sale.business_id
WHERE declined = 0

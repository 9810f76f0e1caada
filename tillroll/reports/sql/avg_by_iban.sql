SELECT company_name, iban, ${mean_in_cents(amount)} AS avg_amount
FROM ledger_transactions
JOIN ledger_companies ON ledger_companies.id = business_id AND company_name = 'Zelquorin Ltd'
JOIN ledger_cards ON ledger_cards.id = card_id
GROUP BY company_name, iban

WITH users AS (FROM american_users_raw UNION ALL FROM european_users_raw)
SELECT 'transactions' AS table_name, * FROM ${repeated_ids(transactions_raw)}
UNION ALL SELECT 'companies', * FROM ${repeated_ids(companies_raw)}
UNION ALL SELECT 'credit_cards', * FROM ${repeated_ids(credit_cards_raw)}
UNION ALL SELECT 'products', * FROM ${repeated_ids(products_raw)}
UNION ALL SELECT 'all_users', * FROM ${repeated_ids(users)}

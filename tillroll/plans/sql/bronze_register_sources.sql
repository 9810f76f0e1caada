${column_contents(transactions_raw)}
UNION ALL ${column_contents(companies_raw)}
UNION ALL ${column_contents(american_users_raw)}
UNION ALL ${column_contents(european_users_raw)}
UNION ALL ${column_contents(credit_cards_raw)}
UNION ALL ${column_contents(products_raw)}

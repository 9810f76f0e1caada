${table_cells(transactions_raw)}
UNION ALL ${table_cells(companies_raw)}
UNION ALL ${table_cells(american_users_raw)}
UNION ALL ${table_cells(european_users_raw)}
UNION ALL ${table_cells(credit_cards_raw)}
UNION ALL ${table_cells(products_raw)}

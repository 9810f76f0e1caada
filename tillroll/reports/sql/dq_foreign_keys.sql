WITH users AS (SELECT id FROM american_users_raw UNION SELECT id FROM european_users_raw),
dangling (child_table, child_column, missing_key) AS (
    SELECT 'transactions_raw', 'card_id', card_id
    FROM transactions_raw ANTI JOIN credit_cards_raw AS parent ON parent.id = card_id
    UNION ALL
    SELECT 'transactions_raw', 'business_id', business_id
    FROM transactions_raw ANTI JOIN companies_raw AS parent ON parent.id = business_id
    UNION ALL
    SELECT 'transactions_raw', 'user_id', CAST(user_id AS VARCHAR)
    FROM transactions_raw ANTI JOIN users ON users.id = user_id
    UNION ALL
    SELECT 'credit_cards_raw', 'user_id', CAST(user_id AS VARCHAR)
    FROM credit_cards_raw ANTI JOIN users ON users.id = user_id
)
SELECT *, count(*) AS row_count FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL

SELECT table_name, outcome, count(*) AS row_count
FROM (
    SELECT 'all_users' AS table_name, outcome FROM ${user_outcomes}
    UNION ALL SELECT 'companies', outcome FROM ${company_outcomes}
    UNION ALL SELECT 'credit_cards', outcome FROM ${card_outcomes}
    UNION ALL SELECT 'transactions', outcome FROM ${transaction_outcomes}
)
GROUP BY ALL

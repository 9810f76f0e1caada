SELECT * EXCLUDE (origin), if(origin = 'American', 'America', 'Europe') AS region
FROM ${silver_users_combined} AS users
WHERE (SELECT count(*) FROM ledger_transactions AS paid WHERE paid.user_id = users.user_id) > 80

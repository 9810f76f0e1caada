SELECT id AS user_id, * EXCLUDE (id), 'American' AS origin FROM american_users_raw
UNION ALL
SELECT id AS user_id, * EXCLUDE (id), 'European' AS origin FROM european_users_raw

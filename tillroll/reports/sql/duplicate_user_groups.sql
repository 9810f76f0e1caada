WITH RECURSIVE users AS (SELECT * FROM ${silver_users_combined} WHERE user_id IS NOT NULL),
contacts AS (
    SELECT
        user_id,
        'email' AS kind,
        translate(
            trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS contact
    FROM users
    UNION
    SELECT user_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM users
),
spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY kind, contact) AS hub
    FROM contacts
    WHERE contact <> ''
),
links (a, b) AS (SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id

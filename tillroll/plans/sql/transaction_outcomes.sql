WITH files AS ${bronze_native_copy},
users AS (SELECT id FROM ${user_outcomes} WHERE outcome = 'loaded'),
companies AS (SELECT id FROM ${company_outcomes} WHERE outcome = 'loaded'),
cards AS (SELECT id FROM ${card_outcomes} WHERE outcome = 'loaded'),
offered AS (
    SELECT
        *,
        files AS content,
        id IS NULL AS incomplete,
        (user_id IS NOT NULL AND user_id NOT IN (FROM users))
        OR (business_id IS NOT NULL AND business_id NOT IN (FROM companies))
        OR (card_id IS NOT NULL AND card_id NOT IN (FROM cards)) AS orphaned
    FROM files
)
SELECT * FROM ${row_outcomes(offered)}

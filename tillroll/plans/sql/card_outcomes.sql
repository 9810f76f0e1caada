WITH files AS (SELECT card_id AS id, * EXCLUDE (card_id) FROM ${silver_cards_clean}),
owners AS (SELECT id FROM ${user_outcomes} WHERE outcome = 'loaded'),
offered AS (
    SELECT
        *,
        files AS content,
        id IS NULL AS incomplete,
        user_id IS NOT NULL AND user_id NOT IN (FROM owners) AS orphaned
    FROM files
)
SELECT * FROM ${row_outcomes(offered)}

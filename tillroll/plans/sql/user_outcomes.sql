WITH files AS (
    SELECT id, nullif(COLUMNS(* EXCLUDE (id)), ''), 'America' AS region FROM american_users_raw
    UNION ALL
    SELECT id, nullif(COLUMNS(* EXCLUDE (id)), ''), 'Europe' AS region FROM european_users_raw
),
offered AS (
    SELECT
        *,
        files AS content,
        id IS NULL OR name IS NULL OR surname IS NULL AS incomplete,
        false AS orphaned
    FROM files
)
SELECT * FROM ${row_outcomes(offered)}

SELECT
    id AS user_id,
    * EXCLUDE (id, outcome) REPLACE (
        CASE WHEN regexp_full_match(trim(birth_date, ' '), '[A-Za-z]{3} \d{1,2}, \d{4}')
            AND NOT contains(birth_date, '0000')
        THEN CAST(try_strptime(trim(birth_date, ' '), '%b %d, %Y') AS DATE)
        END AS birth_date
    )
FROM ${user_outcomes}
WHERE outcome = 'loaded'

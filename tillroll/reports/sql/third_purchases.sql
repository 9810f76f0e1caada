-- Each user's third purchase in a relation of clean transactions.
WITH numbered AS (
    SELECT *, row_number() OVER in_time AS place
    FROM :value
    WINDOW in_time AS (
        PARTITION BY user_id ORDER BY "timestamp" NULLS FIRST, transaction_id NULLS FIRST, amount
    )
),
milestones AS (
    SELECT
        user_id,
        CAST(max("timestamp") FILTER (place = 3) AS DATE) AS data_3a_compra,
        max(amount) FILTER (place = 3) AS import_3a_compra,
        ${mean_in_cents(amount)} AS avg_primeres_3
    FROM numbered
    WHERE place <= 3
    GROUP BY user_id
    HAVING count(*) = 3
)
SELECT user_id, name || ' ' || surname AS nom_complet, email, milestones.* EXCLUDE (user_id)
FROM ${silver_users_combined} JOIN milestones USING (user_id)

-- The status of each card of a relation of transactions.
SELECT card_id, if(flags[1:3] IS NOT DISTINCT FROM [1, 1, 1], 'INACTIVA', 'ACTIVA') AS status
FROM (
    SELECT card_id, list(declined ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS flags
    FROM :value
    GROUP BY card_id
)

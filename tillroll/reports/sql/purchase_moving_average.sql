SELECT id, user_id, "timestamp", amount, purchase_number, ${mean_in_cents(recent)} AS moving_avg
FROM (
    SELECT *, unnest(last_three) AS recent
    FROM (
        SELECT
            *,
            row_number() OVER in_time AS purchase_number,
            list(amount) OVER (in_time ROWS 2 PRECEDING) AS last_three
        FROM ledger_transactions
        WHERE user_id IS NOT NULL
        WINDOW in_time AS (PARTITION BY user_id ORDER BY "timestamp" NULLS FIRST, id)
    )
)
GROUP BY id, user_id, "timestamp", amount, purchase_number

SELECT
    id,
    card_id,
    "timestamp",
    amount,
    lag(id) OVER in_time AS previous_id,
    lag(amount) OVER in_time AS previous_amount
FROM ledger_transactions
WHERE declined = 0 AND card_id IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW in_time AS (PARTITION BY card_id ORDER BY "timestamp", id)
QUALIFY "timestamp" <= lag("timestamp") OVER in_time + INTERVAL 1 MINUTE

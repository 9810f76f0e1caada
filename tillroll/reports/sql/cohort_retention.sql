WITH purchases AS (
    SELECT
        user_id,
        CAST(date_trunc('month', "timestamp") AS DATE) AS month_start,
        CAST(date_trunc('month', min("timestamp") OVER (PARTITION BY user_id)) AS DATE) AS cohort
    FROM ledger_transactions
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM purchases GROUP BY cohort)
SELECT
    cohort,
    CAST(date_diff('month', cohort, month_start) AS INT) AS months_later,
    count(DISTINCT user_id) AS buyers,
    cohort_size
FROM purchases JOIN sizes USING (cohort)
GROUP BY ALL

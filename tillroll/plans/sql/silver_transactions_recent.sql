SELECT
    * EXCLUDE ("timestamp"),
    TIMESTAMP '2025-01-15 07:00:00' - to_days(CAST(
        floor(50 * CAST('0x' || md5(coalesce(transaction_id, ''))[1:8] AS BIGINT) / 2 ** 32 + 0.5)
        AS INT
    )) AS "timestamp"
FROM ${silver_transactions_clean}

SELECT
    CAST("timestamp" AS DATE) AS sale_date,
    count(*) AS transaction_count,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS total_sold
FROM ${transaction_changes_merge}
GROUP BY sale_date

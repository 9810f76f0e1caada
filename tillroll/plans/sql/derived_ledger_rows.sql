-- A relation of transactions, its card statuses and its daily totals, each row with its key as text.
SELECT 'transactions' AS table_name, id AS key, CAST(paid AS VARCHAR) AS content, amount
FROM :value AS paid
UNION ALL
SELECT 'card_status', card_id, status, NULL FROM ${card_statuses(:value)}
UNION ALL
SELECT 'daily_sales', strftime("timestamp", '%Y-%m-%d'), concat(count(*), ' ', sum(amount)), sum(amount)
FROM :value
GROUP BY ALL

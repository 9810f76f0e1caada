WITH clean AS ${silver_transactions_clean},
lines AS (
    SELECT *, row_number() OVER (PARTITION BY ticket) = 1 AS opens_ticket
    FROM ${basket_pieces(clean)} JOIN ${silver_products_clean} ON product_id = entry
)
SELECT
    CAST(date_trunc('month', "timestamp") AS DATE) AS month_start,
    count(*) FILTER (opens_ticket) AS ticket_count,
    CAST(sum(amount) FILTER (opens_ticket) AS DECIMAL(20, 2)) AS ticket_total,
    count(*) AS units,
    count(DISTINCT product_id) AS distinct_products,
    CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS net_value,
    CAST(coalesce(sum(round(price * 1.21, 2)), 0) AS DECIMAL(20, 2)) AS taxed_value
FROM lines
GROUP BY month_start

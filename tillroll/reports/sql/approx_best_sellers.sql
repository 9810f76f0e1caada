SELECT
    entry AS product_id,
    count(*) AS approx_units,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_units
FROM ${basket_pieces(transactions_raw)}
WHERE entry IS NOT NULL
GROUP BY entry
QUALIFY 200 * approx_units >= total_units

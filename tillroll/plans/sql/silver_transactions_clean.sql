SELECT
    id AS transaction_id,
    card_id,
    business_id,
    ${utc_time(raw.timestamp)} AS "timestamp",
    CAST(coalesce(${money(raw.amount)}, 0) AS DECIMAL(10, 2)) AS amount,
    declined,
    product_ids,
    user_id,
    ${coordinate(raw.lat)} AS lat,
    ${coordinate(raw.longitude)} AS longitude
FROM transactions_raw AS raw

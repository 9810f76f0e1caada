SELECT
    id,
    card_id,
    business_id,
    ${utc_time(raw.timestamp)} AS "timestamp",
    ${money(raw.amount)} AS amount,
    declined,
    product_ids,
    user_id,
    ${coordinate(raw.lat)} AS lat,
    ${coordinate(raw.longitude)} AS longitude
FROM ${transaction_outcomes} AS raw
WHERE outcome = 'loaded'

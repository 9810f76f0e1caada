SELECT
    nullif(COLUMNS(['id', 'card_id', 'business_id', 'timestamp', 'amount']), ''),
    declined,
    nullif(product_ids, '') AS product_ids,
    user_id,
    nullif(COLUMNS(['lat', 'longitude']), '')
FROM transactions_raw

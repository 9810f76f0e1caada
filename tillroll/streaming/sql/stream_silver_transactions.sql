SELECT
    * REPLACE (
        nullif(transaction_id, '') AS transaction_id,
        nullif(card_id, '') AS card_id,
        nullif(business_id, '') AS business_id,
        nullif(product_ids, '') AS product_ids
    )
FROM ${silver_transactions_clean}

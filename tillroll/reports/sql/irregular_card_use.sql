WITH cards AS (
    SELECT
        id AS card_id,
        if(count(DISTINCT user_id) = 1, min(user_id), NULL) AS owner_id,
        max(${expiry_date(expiring_date)}) AS expires_on
    FROM credit_cards_raw
    GROUP BY id
)
SELECT
    card_id,
    owner_id,
    expires_on,
    count(*) AS payments,
    count(*) FILTER (CAST("timestamp" AS DATE) > expires_on) AS after_expiry,
    count(*) FILTER (user_id <> owner_id) AS by_others
FROM ${silver_transactions_clean} JOIN cards USING (card_id)
WHERE declined = 0
GROUP BY card_id, owner_id, expires_on
HAVING after_expiry > 0 OR by_others > 0

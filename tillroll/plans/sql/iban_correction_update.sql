WITH latest AS (
    SELECT DISTINCT ON (card_id) card_id, iban
    FROM iban_corrections
    WHERE length(iban) <= 34
    ORDER BY requested_at DESC NULLS LAST, correction_id DESC
)
SELECT cards.* REPLACE (coalesce(latest.iban, cards.iban) AS iban)
FROM ledger_cards AS cards LEFT JOIN latest ON card_id = id

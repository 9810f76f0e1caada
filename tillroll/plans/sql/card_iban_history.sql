WITH entries AS (
    SELECT DISTINCT ON (card_id, requested_at) card_id, requested_at, iban
    FROM (
        FROM iban_corrections WHERE length(iban) <= 34 AND card_id IN (SELECT id FROM ledger_cards)
        UNION ALL BY NAME
        SELECT id AS card_id, iban FROM ledger_cards
    )
    ORDER BY correction_id DESC NULLS LAST
),
starts AS (
    FROM entries
    QUALIFY iban IS DISTINCT FROM lag(iban) OVER (
        PARTITION BY card_id ORDER BY requested_at NULLS FIRST
    )
),
versions AS (
    SELECT
        card_id,
        CAST(row_number() OVER in_time AS INTEGER) AS version_number,
        iban,
        requested_at AS valid_from,
        lead(requested_at) OVER in_time AS valid_to
    FROM starts
    WINDOW in_time AS (PARTITION BY card_id ORDER BY requested_at NULLS FIRST)
)
SELECT
    versions.*,
    count(paid.id) AS payment_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS payment_total
FROM versions
LEFT JOIN (FROM ledger_transactions WHERE declined = 0 AND "timestamp" IS NOT NULL) AS paid
    ON paid.card_id = versions.card_id
    AND "timestamp" >= coalesce(valid_from, '-infinity')
    AND "timestamp" < coalesce(valid_to, 'infinity')
GROUP BY ALL

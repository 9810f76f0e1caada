WITH inserts AS (
    SELECT
        batch_id,
        id IS NULL
        OR id IN (SELECT id FROM ledger_transactions)
        OR change_id > min(change_id) OVER (PARTITION BY id) AS bad_key,
        (business_id IS NOT NULL AND business_id NOT IN (SELECT id FROM ledger_companies))
        OR (card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM ledger_cards)) AS orphan
    FROM transaction_changes
    WHERE change_type = 'insert'
)
SELECT
    batch_id,
    count(*) AS offered_rows,
    count(*) FILTER (bad_key) AS bad_key_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    bad_key_rows = 0 AND orphan_rows = 0 AS accepted,
    if(accepted, offered_rows, 0) AS stored_rows
FROM inserts
GROUP BY batch_id

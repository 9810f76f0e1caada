WITH latest AS (
    SELECT DISTINCT ON (id) * EXCLUDE (change_id, batch_id)
    FROM transaction_changes
    WHERE id IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    ORDER BY change_id DESC
)
SELECT * FROM ledger_transactions ANTI JOIN latest USING (id)
UNION ALL
SELECT * EXCLUDE (change_type) FROM latest WHERE change_type <> 'delete'

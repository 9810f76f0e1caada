WITH merged AS ${transaction_changes_merge},
earlier AS (
    FROM ${derived_ledger_rows(ledger_transactions)}
    UNION ALL SELECT 'companies', id, '', NULL FROM ledger_companies
    UNION ALL SELECT 'cards', id, iban, NULL FROM ledger_cards
),
later AS (
    FROM ${derived_ledger_rows(merged)}
    UNION SELECT 'companies', id, '', NULL FROM ledger_companies
    UNION SELECT 'companies', business_id, '', NULL FROM merged WHERE business_id IS NOT NULL
    UNION SELECT 'cards', id, iban, NULL FROM ${iban_correction_update}
    UNION SELECT 'cards', card_id, 'stand-in', NULL
    FROM merged
    WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM ledger_cards)
),
compared AS (
    SELECT
        coalesce(earlier.table_name, later.table_name) AS table_name,
        earlier.content AS old,
        later.content AS new,
        later.amount
    FROM earlier FULL JOIN later
        ON earlier.table_name = later.table_name AND earlier.key IS NOT DISTINCT FROM later.key
)
SELECT
    table_name,
    count(new) FILTER (old IS NULL) AS added_rows,
    count(old) FILTER (new IS NULL) AS removed_rows,
    count(*) FILTER (old <> new) AS changed_rows,
    count(new) AS row_count,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS control_total
FROM unnest(['transactions', 'companies', 'cards', 'card_status', 'daily_sales']) AS names (table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name

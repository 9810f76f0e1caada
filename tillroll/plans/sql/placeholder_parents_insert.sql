WITH added AS (
    SELECT DISTINCT ON (id) business_id, card_id
    FROM transaction_changes
    WHERE change_type = 'insert'
        AND id IS NOT NULL
        AND id NOT IN (SELECT id FROM ledger_transactions)
    ORDER BY change_id
),
enlarged AS (SELECT business_id, card_id FROM ledger_transactions UNION ALL FROM added)
SELECT
    'companies' AS parent_table,
    business_id AS parent_id,
    'DUMMY' AS marker,
    count(*) AS transaction_count
FROM enlarged
WHERE business_id IN (SELECT business_id FROM added EXCEPT SELECT id FROM ledger_companies)
GROUP BY business_id
UNION ALL
SELECT 'cards', card_id, repeat('X', 24), count(*)
FROM enlarged
WHERE card_id IN (SELECT card_id FROM added EXCEPT SELECT id FROM ledger_cards)
GROUP BY card_id

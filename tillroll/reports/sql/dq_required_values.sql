WITH required AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (
        VALUES
            ('transactions_raw', ['id']),
            ('companies_raw', ['id']),
            ('american_users_raw', ['id', 'name', 'surname']),
            ('european_users_raw', ['id', 'name', 'surname']),
            ('credit_cards_raw', ['id', 'iban', 'pan', 'pin', 'cvv', 'expiring_date']),
            ('products_raw', ['id'])
    ) AS rules (table_name, names)
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count
FROM required LEFT JOIN ${export_cells} AS cells USING (table_name, column_name)
GROUP BY table_name, column_name

WITH limits AS (
    SELECT table_name, unnest(map_keys(lengths)) AS column_name, unnest(map_values(lengths)) AS most
    FROM (
        SELECT unnest(table_names) AS table_name, lengths
        FROM (
            VALUES
                (['transactions_raw'], MAP {
                    'id': 40, 'card_id': 9, 'business_id': 7, 'product_ids': 25
                }),
                (['companies_raw'], MAP {
                    'id': 7, 'company_name': 50, 'phone': 20, 'email': 40, 'country': 25,
                    'website': 50
                }),
                (['american_users_raw', 'european_users_raw'], MAP {
                    'name': 20, 'surname': 20, 'phone': 20, 'email': 40, 'country': 25, 'city': 25,
                    'postal_code': 15, 'address': 50
                }),
                (['credit_cards_raw'], MAP {
                    'id': 9, 'iban': 34, 'pan': 19, 'pin': 25, 'cvv': 50, 'track1': 50, 'track2': 50
                }),
                (['products_raw'], MAP {
                    'product_name': 60, 'price': 10, 'colour': 15, 'warehouse_id': 10
                })
        ) AS rules (table_names, lengths)
    )
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (length(cell) > most) AS violation_count,
    CAST(max(length(cell)) AS INT) AS max_length
FROM limits LEFT JOIN ${export_cells} USING (table_name, column_name)
GROUP BY table_name, column_name
UNION ALL
SELECT 'transactions_raw', 'amount', count(${plain_decimal(amount)}) - count(${money(amount)}), NULL
FROM transactions_raw

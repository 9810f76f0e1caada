WITH built AS ${medallion_build},
mart AS ${sales_mart_build},
objects (object_name, object_kind, row_count, total) AS (
    SELECT
        object_name,
        if(object_name = 'v_marketing_kpis', 'view', 'table'),
        row_count,
        if(object_name = 'products_clean', NULL, control_total)
    FROM built
    WHERE layer <> 'export'
    UNION ALL
    SELECT
        unnest(['transactions_stream', 'transactions_recent', 'fact_transactions_optimized']),
        'table',
        row_count,
        control_total
    FROM built
    WHERE object_name = 'transactions_clean'
    UNION ALL SELECT 'transactions_raw', 'external', count(*), NULL FROM transactions_raw
    UNION ALL SELECT 'companies_raw', 'external', count(*), NULL FROM companies_raw
    UNION ALL SELECT 'american_users_raw', 'external', count(*), NULL FROM american_users_raw
    UNION ALL SELECT 'european_users_raw', 'external', count(*), NULL FROM european_users_raw
    UNION ALL SELECT 'credit_cards_raw', 'external', count(*), NULL FROM credit_cards_raw
    UNION ALL SELECT 'products_raw', 'table', count(*), NULL FROM products_raw
    UNION ALL SELECT 'mv_daily_sales', 'table', count(*), sum(total_sold) FROM mart
    UNION ALL SELECT 'dim_transactions_flat', 'table', count(*), sum(product_price_tax_inc)
    FROM ${line_items_daily_rebuild}
    UNION ALL SELECT 'calculate_tax', 'function', NULL, sum(product_price_tax_inc)
    FROM ${line_items_daily_rebuild}
)
SELECT object_name, object_kind, row_count, CAST(total AS DECIMAL(20, 2)) AS control_total FROM objects

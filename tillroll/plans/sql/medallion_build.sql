WITH clients AS (
    SELECT ${mean_in_cents(amount)} AS mean
    FROM ${silver_transactions_clean} JOIN ${silver_companies_clean} ON company_id = business_id
    GROUP BY company_name, phone, country
),
ranking AS (SELECT DISTINCT * FROM ${export_product_ranking}),
figures (object_name, layer, row_count, total) AS (
    SELECT 'transactions_clean', 'silver', count(*), sum(amount) FROM ${silver_transactions_clean}
    UNION ALL SELECT 'products_clean', 'silver', count(*), sum(price) FROM ${silver_products_clean}
    UNION ALL SELECT 'users_combined', 'silver', count(*), NULL FROM ${silver_users_combined}
    UNION ALL SELECT 'companies_clean', 'silver', count(*), NULL FROM companies_raw
    UNION ALL SELECT 'credit_cards_clean', 'silver', count(*), NULL FROM credit_cards_raw
    UNION ALL SELECT 'v_marketing_kpis', 'gold', count(*), sum(mean) FROM clients
    UNION ALL SELECT 'product_sales_ranking', 'gold', count(*), sum(total_sold * 1.00) FROM ranking
    UNION ALL
    SELECT 'product_sales_ranking_csv', 'export', count(*), sum(total_sold * 1.00) FROM ranking
)
SELECT object_name, layer, row_count, CAST(total AS DECIMAL(20, 2)) AS control_total FROM figures

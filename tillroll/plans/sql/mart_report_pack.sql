WITH fact AS ${gold_fact_optimized},
totals AS ${sales_mart_build},
ticket AS (FROM fact WHERE transaction_id = '7C41F0E1-5A1E-4B0B-9D3E-0A62CE5B8D42'),
reports (report_name, subject, report_date, figure) AS (
    SELECT 'country_day_transactions', company_name, fecha, amount FROM ${country_day_transactions}
    UNION ALL SELECT 'vip_users', CAST(user_id AS VARCHAR), NULL, total_gastat FROM ${vip_users}
    UNION ALL SELECT 'third_purchase', CAST(user_id AS VARCHAR), data_3a_compra, avg_primeres_3
    FROM ${third_purchases(fact)}
    UNION ALL SELECT 'day_over_day_sales', NULL, data_venda, diff_percentual
    FROM ${daily_changes(totals)}
    UNION ALL SELECT 'year_to_date_sales', NULL, data_venda, vendes_ytd FROM ${running_totals(totals)}
    UNION ALL SELECT 'top_products', product_name, NULL, cant_vendes FROM ${top_products}
    UNION ALL SELECT 'transaction_lines_lookup', CAST(product_id AS VARCHAR), sale_date, price
    FROM ${basket_pieces(ticket)} JOIN ${silver_products_clean} ON product_id = entry
)
SELECT * REPLACE (CAST(figure AS DECIMAL(24, 2)) AS figure) FROM reports

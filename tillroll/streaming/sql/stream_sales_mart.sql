SELECT sale_date, transaction_count, total_sold AS fact_total, total_sold, line_count, total_tax_inc
FROM ${sales_mart_build}

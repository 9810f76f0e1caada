WITH totals AS ${gold_daily_sales}
SELECT * FROM ${daily_changes(totals)} ORDER BY data_venda

WITH totals AS ${gold_daily_sales}
SELECT * FROM ${running_totals(totals)}

SELECT * FROM ${gold_daily_sales}

SELECT DISTINCT country FROM ${approved_sales}

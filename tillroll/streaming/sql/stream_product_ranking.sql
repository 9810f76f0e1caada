SELECT DISTINCT product_id, total_sold FROM ${gold_product_ranking} WHERE product_id IS NOT NULL

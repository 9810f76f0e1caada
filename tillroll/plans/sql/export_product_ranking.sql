SELECT * REPLACE (nullif(name, '') AS name, nullif(colour, '') AS colour)
FROM ${gold_product_ranking}

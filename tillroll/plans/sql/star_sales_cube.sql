WITH sales AS (
    SELECT
        CAST(year(paid."timestamp") AS INTEGER) AS sale_year,
        sellers.country AS company_country,
        buyers.country AS user_country,
        paid.user_id,
        amount
    FROM ${star_load_transactions} AS paid
    LEFT JOIN ${star_load_companies} AS sellers ON company_id = business_id
    LEFT JOIN ${star_load_users} AS buyers USING (user_id)
    WHERE declined = 0
)
SELECT
    CAST(grouping(sale_year, company_country, user_country) AS INTEGER) AS rolled_up,
    sale_year,
    company_country,
    user_country,
    count(*) AS sale_count,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue,
    count(DISTINCT user_id) AS buyer_count
FROM sales
GROUP BY CUBE (sale_year, company_country, user_country)
HAVING count(*) > 0

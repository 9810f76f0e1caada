-- Each day's change in a relation of daily totals.
WITH days AS (
    SELECT
        sale_date AS data_venda,
        total_sold AS vendes_avui,
        lag(total_sold) OVER (ORDER BY sale_date) AS vendes_ahir
    FROM :value
    WHERE sale_date IS NOT NULL
),
cents AS (
    SELECT
        *,
        CAST((vendes_avui - vendes_ahir) * 100 AS HUGEINT) AS rise,
        nullif(CAST(vendes_ahir * 100 AS HUGEINT), 0) AS base
    FROM days
)
SELECT
    data_venda,
    vendes_avui,
    vendes_ahir,
    CAST(
        sign(rise) * sign(base) * ((20000 * abs(rise) + abs(base)) // (2 * abs(base))) * 0.01
        AS DECIMAL(24, 2)
    ) AS diff_percentual
FROM cents
ORDER BY data_venda

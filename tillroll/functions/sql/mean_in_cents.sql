-- The mean of amounts with halves away from zero, in integers because DuckDB's avg is a double.
CAST(
    sign(sum(:value)) * (
        (abs(CAST(sum(:value) * 200 AS BIGINT)) + count(:value)) // nullif(2 * count(:value), 0)
    ) * 0.01 AS DECIMAL(10, 2)
)

WITH cells AS (
    SELECT column_name, nullif(cell, '') AS cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM :value)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
listing AS (
    SELECT column_name, column_type, CAST(row_number() OVER () AS INT) AS column_position
    FROM (DESCRIBE :value)
)
SELECT
    ':value' AS table_name,
    column_name,
    column_position,
    count(cells.column_name) AS row_count,
    count(cell) AS value_count,
    if(column_type = 'VARCHAR', CAST(coalesce(sum(strlen(cell)), 0) AS BIGINT), NULL) AS text_bytes
FROM listing LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_position, column_type

SELECT
    ':value' AS table_name,
    column_name,
    CAST(row_number() OVER () AS INT) AS column_position,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type
FROM (DESCRIBE :value)
WHERE column_name <> 'pan'

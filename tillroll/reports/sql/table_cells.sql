SELECT ':value' AS table_name, column_name, cell
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM :value)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))

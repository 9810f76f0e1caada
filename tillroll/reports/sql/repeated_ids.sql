SELECT
    CAST(id AS VARCHAR) AS key_value,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS version_count
FROM :value AS whole_row
GROUP BY id
HAVING count(*) > 1 OR id IS NULL

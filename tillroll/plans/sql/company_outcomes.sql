WITH files AS (SELECT nullif(COLUMNS(*), '') FROM companies_raw),
offered AS (SELECT *, files AS content, id IS NULL AS incomplete, false AS orphaned FROM files)
SELECT * FROM ${row_outcomes(offered)}

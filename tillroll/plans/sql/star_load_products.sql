WITH files AS ${bronze_import_products},
offered AS (SELECT *, files AS content, id IS NULL AS incomplete, false AS orphaned FROM files)
SELECT * EXCLUDE (outcome) FROM ${row_outcomes(offered)} WHERE outcome = 'loaded'

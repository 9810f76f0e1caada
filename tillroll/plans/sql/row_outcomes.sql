-- The outcome of each row of a relation that has id, content, incomplete and orphaned.
SELECT
    * EXCLUDE (content, incomplete, orphaned),
    CASE
        WHEN incomplete THEN 'missing_required'
        WHEN count(DISTINCT content) OVER same_id > 1 THEN 'key_conflict'
        WHEN row_number() OVER same_id > 1 THEN 'copy'
        WHEN orphaned THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
FROM :value
WINDOW same_id AS (PARTITION BY id, incomplete)

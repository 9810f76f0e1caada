WITH typed AS (
    SELECT
        CAST(${utc_time(raw.timestamp)} AS DATE) AS sale_date,
        coalesce(${money(raw.amount)}, 0) AS amount,
        if(outcome = 'loaded' AND declined = 0, 'approved', outcome) AS fate
    FROM ${transaction_outcomes} AS raw
)
SELECT
    sale_date,
    count(*) AS warehouse_rows,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS warehouse_total,
    count(*) FILTER (fate = 'approved') AS star_rows,
    CAST(sum(if(fate = 'approved', amount, 0)) AS DECIMAL(20, 2)) AS star_total,
    CAST(sum(if(fate = 'loaded', amount, 0)) AS DECIMAL(20, 2)) AS unapproved_total,
    CAST(sum(if(fate = 'missing_required', amount, 0)) AS DECIMAL(20, 2)) AS missing_id_total,
    CAST(sum(if(fate = 'key_conflict', amount, 0)) AS DECIMAL(20, 2)) AS conflict_total,
    CAST(sum(if(fate = 'copy', amount, 0)) AS DECIMAL(20, 2)) AS copy_total,
    CAST(sum(if(fate = 'orphan', amount, 0)) AS DECIMAL(20, 2)) AS orphan_total
FROM typed
GROUP BY sale_date

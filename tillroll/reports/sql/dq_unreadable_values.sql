WITH counts (column_name, row_count, present, readable) AS (
    SELECT 'timestamp', count(*), count(nullif(trim("timestamp", ' '), '')),
        count(${utc_time("timestamp")})
    FROM transactions_raw
    UNION ALL
    SELECT 'amount', count(*), count(nullif(trim(amount, ' '), '')), count(${money(amount)})
    FROM transactions_raw
    UNION ALL
    SELECT 'lat', count(*), count(nullif(trim(lat, ' '), '')), count(${plain_decimal(lat)})
    FROM transactions_raw
    UNION ALL
    SELECT 'longitude', count(*), count(nullif(trim(longitude, ' '), '')),
        count(${plain_decimal(longitude)})
    FROM transactions_raw
)
SELECT
    column_name,
    row_count - present AS missing_count,
    readable AS readable_count,
    present - readable AS unreadable_count
FROM counts

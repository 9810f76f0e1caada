SELECT
    *,
    trim(raw_piece, ' ') AS piece,
    CAST(CASE WHEN regexp_full_match(piece, '[0-9]{1,18}') THEN piece END AS BIGINT) AS entry
FROM (
    SELECT
        *,
        unnest(string_split(product_ids, ',')) AS raw_piece,
        generate_subscripts(string_split(product_ids, ','), 1) AS item_position
    FROM (SELECT *, row_number() OVER () AS ticket FROM :value)
)

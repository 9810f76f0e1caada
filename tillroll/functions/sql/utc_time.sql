CASE WHEN regexp_full_match(
    trim(:value, ' '),
    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?'
) AND trim(:value, ' ')[1:4] <> '0000'
THEN TRY_CAST(trim(:value, ' ')[1:19] AS TIMESTAMP) - to_minutes(coalesce(
    if(trim(:value, ' ')[20] = '-', -1, 1) * (
        60 * TRY_CAST(trim(:value, ' ')[21:22] AS INT) + TRY_CAST(trim(:value, ' ')[24:25] AS INT)
    ),
    0
))
END

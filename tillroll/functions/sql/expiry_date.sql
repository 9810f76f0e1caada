TRY_CAST(
    CASE WHEN regexp_full_match(trim(:value, ' '), '\d{1,2}/\d{1,2}/\d\d')
    THEN if(trim(:value, ' ')[-2:] < '70', '20', '19')
        || regexp_replace(trim(:value, ' '), '(.*)/(.*)/(.*)', '\3-\1-\2')
    END AS DATE
)

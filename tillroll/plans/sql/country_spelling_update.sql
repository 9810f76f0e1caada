SELECT
    * REPLACE (
        if(lower(strip_accents(trim(country, ' '))) = 'germany', 'Germany', country) AS country
    )
FROM ledger_companies

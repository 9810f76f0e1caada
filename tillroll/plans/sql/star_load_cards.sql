SELECT * EXCLUDE (outcome) REPLACE (${expiry_date(expiring_date)} AS expiring_date)
FROM ${card_outcomes}
WHERE outcome = 'loaded'

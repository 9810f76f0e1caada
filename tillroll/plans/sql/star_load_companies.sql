SELECT id AS company_id, * EXCLUDE (id, outcome) FROM ${company_outcomes} WHERE outcome = 'loaded'

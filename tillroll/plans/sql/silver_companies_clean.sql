SELECT nullif(id, '') AS company_id, nullif(COLUMNS(* EXCLUDE (id)), '') FROM companies_raw

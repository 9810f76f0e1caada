SELECT nullif(id, '') AS card_id, user_id, nullif(COLUMNS(* EXCLUDE (id, user_id)), '')
FROM credit_cards_raw

SELECT count(card_id) FILTER (status = 'ACTIVA') AS activas FROM ${card_status_table}

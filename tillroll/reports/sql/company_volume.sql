SELECT
    company_id,
    company_name,
    transaction_count AS nro_transacciones,
    if(transaction_count > 400, 'Más de 400', '400 o menos') AS categoria
FROM ${company_scorecard}
ORDER BY nro_transacciones DESC

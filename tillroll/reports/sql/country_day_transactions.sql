SELECT * FROM ${transactions_with_company} WHERE country = 'Germany' AND fecha = '2022-03-12'

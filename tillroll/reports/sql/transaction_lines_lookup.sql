SELECT * FROM ${gold_line_items} WHERE transaction_id = '7C41F0E1-5A1E-4B0B-9D3E-0A62CE5B8D42'

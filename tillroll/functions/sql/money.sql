TRY_CAST(${plain_decimal(:value)} AS DECIMAL(10, 2))

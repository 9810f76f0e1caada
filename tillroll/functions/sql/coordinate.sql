CAST(${plain_decimal(:value)} AS DOUBLE)

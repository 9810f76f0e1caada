CASE WHEN regexp_full_match(trim(:value, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN trim(:value, ' ') END

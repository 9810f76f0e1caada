SELECT count(DISTINCT country) AS cantidad_paises FROM ${approved_sales}

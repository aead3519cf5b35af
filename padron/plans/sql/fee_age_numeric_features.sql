SELECT uuid, edad, pago, CAST(round(CAST(CAST((pago / 10.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pago_decenas, sqrt(pago) AS raiz_pago, CAST(pow(edad, 2) AS DOUBLE) AS edad_cuadrado,
CAST(abs(edad - 20) AS INTEGER) AS diferencia_edad_20, ln(pago + 1) AS log_pago, exp(edad / 100.0) AS exp_edad,
CAST(ntile(4) OVER (ORDER BY pago ASC, uuid ASC NULLS FIRST, edad ASC NULLS FIRST) AS INTEGER) AS cuartil_pago,
percent_rank() OVER (ORDER BY edad ASC) AS percentil_edad
FROM postulantes WHERE pago > 0 AND edad IS NOT NULL

WITH paid AS (SELECT uuid, escuela, pago, edad FROM postulantes WHERE pago > 0 AND edad IS NOT NULL)
SELECT *, CAST(row_number() OVER fees AS INTEGER) AS rank_pago_carrera,
CAST(dense_rank() OVER (PARTITION BY escuela ORDER BY edad) AS INTEGER) AS rank_edad_carrera,
percent_rank() OVER (ORDER BY pago) AS percentil_pago_general,
CAST(ntile(10) OVER (ORDER BY pago, uuid NULLS FIRST, edad, escuela NULLS FIRST) AS INTEGER) AS decil_pago,
AVG(pago) OVER (PARTITION BY escuela) AS pago_prom_carrera,
pago - AVG(pago) OVER (PARTITION BY escuela) AS diferencia_promedio,
lag(pago) OVER fees AS pago_anterior, lead(pago) OVER fees AS pago_siguiente
FROM paid WINDOW fees AS (PARTITION BY escuela ORDER BY pago DESC, uuid NULLS FIRST, edad)
ORDER BY percentil_pago_general DESC, escuela NULLS FIRST, rank_pago_carrera LIMIT 30

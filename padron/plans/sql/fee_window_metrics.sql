SELECT uuid, departamento, escuela, pago, edad,
CAST(row_number() OVER (PARTITION BY departamento ORDER BY pago DESC, uuid ASC NULLS FIRST, escuela ASC NULLS FIRST, edad ASC NULLS FIRST) AS INTEGER) AS ranking_pago_dept,
CAST(rank() OVER (PARTITION BY escuela ORDER BY pago DESC) AS INTEGER) AS rank_pago_carrera,
CAST(dense_rank() OVER (ORDER BY pago DESC) AS INTEGER) AS dense_rank_general,
CAST(SUM(pago) OVER (PARTITION BY escuela) AS BIGINT) AS total_pago_carrera,
AVG(edad) OVER (PARTITION BY departamento ORDER BY pago DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS edad_prom_dept,
MAX(pago) OVER (PARTITION BY escuela) AS pago_max_carrera, MIN(pago) OVER (PARTITION BY escuela) AS pago_min_carrera,
lag(pago) OVER (PARTITION BY departamento ORDER BY pago DESC, uuid ASC NULLS FIRST, escuela ASC NULLS FIRST, edad ASC NULLS FIRST) AS pago_anterior,
lead(pago) OVER (PARTITION BY departamento ORDER BY pago DESC, uuid ASC NULLS FIRST, escuela ASC NULLS FIRST, edad ASC NULLS FIRST) AS pago_siguiente,
percent_rank() OVER (ORDER BY pago DESC) AS percentil_pago
FROM postulantes WHERE pago > 0

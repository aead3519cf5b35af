WITH d AS (SELECT escuela, modalidad, COUNT(*) AS postulantes_directos FROM postulantes WHERE pago IS NOT NULL GROUP BY escuela, modalidad),
v AS (SELECT escuela, modalidad, COUNT(*) AS cantidad_postulantes, AVG(pago) AS pago_promedio, MAX(pago) AS pago_maximo, MIN(pago) AS pago_minimo FROM postulantes WHERE pago > 0 GROUP BY escuela, modalidad)
SELECT d.escuela, d.modalidad, d.postulantes_directos, v.cantidad_postulantes AS total_modalidad_carrera, v.pago_promedio, v.pago_maximo, v.pago_minimo,
CAST(round(CAST(CAST((d.postulantes_directos * 100.0 / v.cantidad_postulantes) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_participacion,
CASE WHEN v.pago_promedio > 200 THEN 'ALTO' WHEN v.pago_promedio > 100 THEN 'MEDIO' ELSE 'BAJO' END AS nivel_pago
FROM d LEFT JOIN v ON d.escuela = v.escuela AND d.modalidad = v.modalidad

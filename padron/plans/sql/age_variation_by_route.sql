SELECT modalidad, COUNT(*) AS total_postulantes, CAST(round(CAST(CAST((AVG(edad)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS edad_promedio, CAST(round(CAST(CAST((stddev_pop(edad)) AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE) AS desviacion_estandar,
CASE WHEN AVG(edad) > 0 THEN CAST(round(CAST(CAST((100.0 * stddev_pop(edad) / AVG(edad)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) ELSE 0.0 END AS coef_variacion_pct
FROM postulantes WHERE edad IS NOT NULL GROUP BY modalidad

SELECT departamento, CAST(MAX(edad) AS DOUBLE) AS edad_maxima, CAST(MIN(edad) AS DOUBLE) AS edad_minima, AVG(edad) AS edad_promedio,
CAST(quantile_cont(edad, 0.5) AS DOUBLE) AS edad_mediana, stddev_pop(edad) AS desviacion_std, COUNT(*) AS total_postulantes
FROM postulantes WHERE edad IS NOT NULL GROUP BY departamento

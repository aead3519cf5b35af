SELECT escuela, COALESCE(CAST(MAX(CASE WHEN pago > 0 THEN pago END) AS DOUBLE), 0) AS pago_maximo,
COALESCE(CAST(MIN(CASE WHEN pago > 0 THEN pago END) AS DOUBLE), 0) AS pago_minimo, COALESCE(AVG(CASE WHEN pago > 0 THEN pago END), 0) AS pago_promedio,
COALESCE(CAST(quantile_cont(CASE WHEN pago > 0 THEN pago END, 0.5) AS DOUBLE), 0) AS pago_mediana, COUNT(CASE WHEN pago > 0 THEN 1 END) AS total_postulantes
FROM postulantes GROUP BY escuela

SELECT escuela, modalidad, COUNT(*) AS cantidad_postulantes, AVG(pago) AS pago_promedio, MAX(pago) AS pago_maximo, MIN(pago) AS pago_minimo FROM postulantes WHERE pago > 0 GROUP BY escuela, modalidad

SELECT AVG(edad) AS edad_promedio_general, AVG(pago) AS pago_promedio_general, COUNT(*) AS total_registros FROM postulantes WHERE pago > 0 AND edad IS NOT NULL

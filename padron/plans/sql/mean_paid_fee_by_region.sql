SELECT departamento, AVG(pago) AS pago_promedio, COUNT(*) AS total_postulantes FROM postulantes WHERE pago > 0 GROUP BY departamento

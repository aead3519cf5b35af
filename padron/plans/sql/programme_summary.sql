SELECT escuela, COUNT(*) AS total_postulantes, AVG(edad) AS edad_promedio, AVG(pago) AS pago_promedio FROM postulantes GROUP BY escuela

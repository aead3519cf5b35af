WITH v AS (SELECT escuela, COUNT(*) AS total_postulantes, AVG(edad) AS edad_promedio, AVG(pago) AS pago_promedio FROM postulantes GROUP BY escuela) SELECT x.uuid, x.escuela, x.edad, x.pago, v.total_postulantes, v.edad_promedio, v.pago_promedio
FROM postulantes x JOIN v ON x.escuela = v.escuela

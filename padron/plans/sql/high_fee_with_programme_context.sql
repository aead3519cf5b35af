WITH v AS (SELECT escuela, COUNT(*) AS total_postulantes, AVG(edad) AS edad_promedio, AVG(pago) AS pago_promedio FROM postulantes GROUP BY escuela) SELECT x.uuid, x.escuela, x.pago, x.edad, v.total_postulantes, v.pago_promedio
FROM postulantes x LEFT JOIN v ON x.escuela = v.escuela WHERE x.pago > 200

WITH a AS (SELECT escuela, COUNT(*) AS total_postulantes, AVG(edad) AS edad_promedio, AVG(pago) AS pago_promedio FROM postulantes GROUP BY escuela), b AS (SELECT escuela, COUNT(CASE WHEN sexo = 'MASCULINO' THEN 1 END) AS hombres, COUNT(CASE WHEN sexo = 'FEMENINO' THEN 1 END) AS mujeres FROM postulantes GROUP BY escuela)
SELECT COALESCE(a.escuela, b.escuela) AS carrera, a.total_postulantes, b.hombres, b.mujeres, a.edad_promedio FROM a FULL OUTER JOIN b ON a.escuela = b.escuela

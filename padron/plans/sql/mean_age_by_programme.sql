SELECT escuela, AVG(edad) AS edad_promedio FROM postulantes WHERE edad IS NOT NULL GROUP BY escuela

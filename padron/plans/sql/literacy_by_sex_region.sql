SELECT sexo, departamento, COUNT(CASE WHEN lee = 'SI' THEN 1 END) AS saben_leer, COUNT(CASE WHEN escribe = 'SI' THEN 1 END) AS saben_escribir, COUNT(CASE WHEN habla = 'SI' THEN 1 END) AS saben_hablar, COUNT(*) AS total_postulantes FROM postulantes GROUP BY ALL

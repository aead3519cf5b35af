SELECT departamento, provincia, distrito_origen, COUNT(*) AS total_postulantes, AVG(edad) AS edad_promedio, COUNT(CASE WHEN sexo = 'MASCULINO' THEN 1 END) AS hombres, COUNT(CASE WHEN sexo = 'FEMENINO' THEN 1 END) AS mujeres FROM postulantes GROUP BY departamento, provincia, distrito_origen

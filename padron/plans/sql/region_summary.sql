SELECT departamento, COUNT(*) AS total_estudiantes, COUNT(DISTINCT escuela) AS carreras_ofertadas FROM postulantes GROUP BY departamento

WITH v AS (SELECT departamento, COUNT(*) AS total_estudiantes, COUNT(DISTINCT escuela) AS carreras_ofertadas FROM postulantes GROUP BY departamento)
SELECT x.uuid, x.departamento, x.escuela, v.total_estudiantes, v.carreras_ofertadas FROM postulantes x JOIN v ON x.departamento = v.departamento

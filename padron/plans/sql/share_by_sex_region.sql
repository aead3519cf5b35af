SELECT sexo, departamento, COUNT(*) AS cantidad, CAST(round(CAST(CAST((COUNT(*) * 100.0 / (SELECT COUNT(*) FROM postulantes)) AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE) AS porcentaje
FROM postulantes GROUP BY sexo, departamento

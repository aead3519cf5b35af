WITH c AS (SELECT departamento, escuela, COUNT(*) AS k FROM postulantes GROUP BY departamento, escuela),
t AS (SELECT departamento, escuela, k, k * 1.0 / SUM(k) OVER (PARTITION BY departamento) AS s FROM c),
h AS (SELECT departamento, COUNT(*) AS num_carreras, SUM(k) AS total_postulantes, -SUM(s * ln(s)) AS hh FROM t GROUP BY departamento)
SELECT departamento, num_carreras, total_postulantes, CAST(round(CAST(CAST((hh) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS indice_shannon,
CASE WHEN num_carreras > 1 THEN CAST(round(CAST(CAST((hh / ln(num_carreras)) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) ELSE 0.0 END AS uniformidad FROM h

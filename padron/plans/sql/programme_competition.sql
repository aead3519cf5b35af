WITH c AS (SELECT escuela, COUNT(*) AS total_postulantes FROM postulantes GROUP BY escuela),
s AS (SELECT escuela, total_postulantes, CAST(CASE escuela WHEN 'INGENIERÍA CIVIL' THEN 150 WHEN 'INGENIERÍA AGRONÓMICA' THEN 120 WHEN 'INGENIERÍA DE ALIMENTOS' THEN 80 WHEN 'ECOTURISMO' THEN 60 WHEN 'ARQUITECTURA' THEN 100 ELSE 50 END AS INTEGER) AS capacidad_estimada FROM c)
SELECT escuela, total_postulantes, capacidad_estimada, CAST(round(CAST(CAST((total_postulantes * 1.0 / capacidad_estimada) AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE) AS ratio_competencia,
CAST(round(CAST(CAST((capacidad_estimada * 100.0 / total_postulantes) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_ocupacion, CAST(round(CAST(CAST((capacidad_estimada * 100.0 / total_postulantes) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS indice_selectividad FROM s

WITH x AS (SELECT CAST(edad AS DOUBLE) AS v FROM postulantes WHERE edad IS NOT NULL),
s AS (SELECT COUNT(*) AS n, AVG(v) AS m, var_pop(v) AS vp, quantile_cont(v, 0.5) AS med, MAX(v) AS mx, MIN(v) AS mn FROM x),
o AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i FROM x)
SELECT n, CAST(round(CAST(CAST((m) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS promedio, CAST(round(CAST(CAST((med) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mediana, mx AS maximo, mn AS minimo, mx - mn AS rango,
CAST(round(CAST(CAST((sqrt(vp)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS desviacion, CAST(round(CAST(CAST((vp) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS varianza, CAST(round(CAST(CAST((100.0 * sqrt(vp) / NULLIF(m, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS coef_variacion,
(SELECT v FROM o WHERE i = floor(n * 0.25)) AS q1, (SELECT v FROM o WHERE i = floor(n * 0.75)) AS q3,
(SELECT v FROM o WHERE i = floor(n * 0.75)) - (SELECT v FROM o WHERE i = floor(n * 0.25)) AS iqr FROM s

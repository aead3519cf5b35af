WITH v AS (SELECT departamento, provincia, distrito_origen, COUNT(*) AS n, AVG(edad) AS m, COUNT(CASE WHEN sexo = 'MASCULINO' THEN 1 END) AS h, COUNT(CASE WHEN sexo = 'FEMENINO' THEN 1 END) AS f
FROM postulantes WHERE departamento IS NOT NULL AND provincia IS NOT NULL AND distrito_origen IS NOT NULL GROUP BY ALL)
SELECT x.uuid, x.escuela, x.departamento, x.edad, v.n AS postulantes_region, v.m AS edad_prom_region, CAST(round(CAST(CAST((x.edad - v.m) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS diferencia_edad_region,
v.h AS hombres, v.f AS mujeres, CAST(round(CAST(CAST((v.h * 100.0 / NULLIF(v.h + v.f, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_masculino_region
FROM postulantes x JOIN v USING (departamento, provincia, distrito_origen) WHERE x.edad IS NOT NULL
ORDER BY postulantes_region DESC, diferencia_edad_region DESC, x.uuid ASC, x.escuela ASC NULLS FIRST LIMIT 15

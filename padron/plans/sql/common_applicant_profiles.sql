WITH p AS (
  SELECT NULLIF(trim(regexp_replace(nfc_normalize(upper(escuela)), '\s+', ' ', 'g')), '') AS escuela, NULLIF(trim(regexp_replace(nfc_normalize(upper(modalidad)), '\s+', ' ', 'g')), '') AS modalidad, NULLIF(trim(regexp_replace(nfc_normalize(upper(departamento)), '\s+', ' ', 'g')), '') AS departamento, NULLIF(trim(regexp_replace(nfc_normalize(upper(sexo)), '\s+', ' ', 'g')), '') AS sexo, NULLIF(trim(regexp_replace(nfc_normalize(upper(idioma)), '\s+', ' ', 'g')), '') AS idioma, NULLIF(trim(regexp_replace(nfc_normalize(upper(tipo_comunidad)), '\s+', ' ', 'g')), '') AS tipo_comunidad, NULLIF(trim(regexp_replace(nfc_normalize(upper(tiene_discapacidad)), '\s+', ' ', 'g')), '') AS tiene_discapacidad,
    CASE WHEN edad < 18 THEN 'MENOR_18' WHEN edad <= 22 THEN '18_22' WHEN edad <= 27 THEN '23_27' WHEN edad > 27 THEN 'MAYOR_27' END AS rango_edad
  FROM postulantes
),
s AS (
  SELECT 'escuela' AS c, escuela AS v, COUNT(*) AS n FROM p GROUP BY escuela
  UNION ALL SELECT 'modalidad' AS c, modalidad AS v, COUNT(*) AS n FROM p GROUP BY modalidad
  UNION ALL SELECT 'departamento' AS c, departamento AS v, COUNT(*) AS n FROM p GROUP BY departamento
  UNION ALL SELECT 'sexo' AS c, sexo AS v, COUNT(*) AS n FROM p GROUP BY sexo
  UNION ALL SELECT 'idioma' AS c, idioma AS v, COUNT(*) AS n FROM p GROUP BY idioma
  UNION ALL SELECT 'tipo_comunidad' AS c, tipo_comunidad AS v, COUNT(*) AS n FROM p GROUP BY tipo_comunidad
  UNION ALL SELECT 'tiene_discapacidad' AS c, tiene_discapacidad AS v, COUNT(*) AS n FROM p GROUP BY tiene_discapacidad
  UNION ALL SELECT 'rango_edad' AS c, rango_edad AS v, COUNT(*) AS n FROM p GROUP BY rango_edad
),
k AS (
  SELECT escuela, modalidad, departamento, sexo, idioma, tipo_comunidad, tiene_discapacidad, rango_edad, COUNT(*) AS filas
  FROM p GROUP BY CUBE (escuela, modalidad, departamento, sexo, idioma, tipo_comunidad, tiene_discapacidad, rango_edad)
  HAVING GROUPING(escuela) + GROUPING(modalidad) + GROUPING(departamento) + GROUPING(sexo) + GROUPING(idioma) + GROUPING(tipo_comunidad) + GROUPING(tiene_discapacidad) + GROUPING(rango_edad) <= 6 AND COUNT(*) * 100 >= (SELECT COUNT(*) FROM p)
    AND (GROUPING(escuela) = 1 OR escuela IS NOT NULL) AND (GROUPING(modalidad) = 1 OR modalidad IS NOT NULL) AND (GROUPING(departamento) = 1 OR departamento IS NOT NULL) AND (GROUPING(sexo) = 1 OR sexo IS NOT NULL) AND (GROUPING(idioma) = 1 OR idioma IS NOT NULL) AND (GROUPING(tipo_comunidad) = 1 OR tipo_comunidad IS NOT NULL) AND (GROUPING(tiene_discapacidad) = 1 OR tiene_discapacidad IS NOT NULL) AND (GROUPING(rango_edad) = 1 OR rango_edad IS NOT NULL)
),
e AS (SELECT *, 100 * filas / (SELECT COUNT(*) FROM p) AS pct, (SELECT COUNT(*) FROM p) * COALESCE((SELECT n FROM s WHERE c = 'escuela' AND v = k.escuela) / (SELECT COUNT(*) FROM p), 1) * COALESCE((SELECT n FROM s WHERE c = 'modalidad' AND v = k.modalidad) / (SELECT COUNT(*) FROM p), 1) * COALESCE((SELECT n FROM s WHERE c = 'departamento' AND v = k.departamento) / (SELECT COUNT(*) FROM p), 1) * COALESCE((SELECT n FROM s WHERE c = 'sexo' AND v = k.sexo) / (SELECT COUNT(*) FROM p), 1) * COALESCE((SELECT n FROM s WHERE c = 'idioma' AND v = k.idioma) / (SELECT COUNT(*) FROM p), 1) * COALESCE((SELECT n FROM s WHERE c = 'tipo_comunidad' AND v = k.tipo_comunidad) / (SELECT COUNT(*) FROM p), 1) * COALESCE((SELECT n FROM s WHERE c = 'tiene_discapacidad' AND v = k.tiene_discapacidad) / (SELECT COUNT(*) FROM p), 1) * COALESCE((SELECT n FROM s WHERE c = 'rango_edad' AND v = k.rango_edad) / (SELECT COUNT(*) FROM p), 1) AS esperadas FROM k)
SELECT *, filas / esperadas AS relacion FROM e

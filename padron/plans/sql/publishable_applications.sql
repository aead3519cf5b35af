WITH r0 AS (
  SELECT trim(regexp_replace(nfc_normalize(upper(departamento)), '\s+', ' ', 'g')) AS departamento, trim(regexp_replace(nfc_normalize(upper(provincia)), '\s+', ' ', 'g')) AS provincia, trim(regexp_replace(nfc_normalize(upper(distrito)), '\s+', ' ', 'g')) AS distrito, trim(regexp_replace(nfc_normalize(upper(sexo)), '\s+', ' ', 'g')) AS sexo,
    CASE WHEN edad < 18 THEN 'MENOR_18' WHEN edad <= 22 THEN '18_22' WHEN edad <= 27 THEN '23_27' WHEN edad > 27 THEN 'MAYOR_27' END AS rango_edad, uuid, fecha_corte, annio_postulacion, escuela, modalidad, pago, idioma, lee, escribe, habla, tiene_discapacidad, tipo_comunidad
  FROM postulantes
),
c0 AS (SELECT *, COUNT(DISTINCT uuid) OVER (PARTITION BY departamento, provincia, distrito, rango_edad, sexo) AS n FROM r0),
r1 AS (SELECT * EXCLUDE (n) FROM c0 WHERE n < 5),
c1 AS (SELECT *, COUNT(DISTINCT uuid) OVER (PARTITION BY departamento, provincia, rango_edad, sexo) AS n FROM r1),
r2 AS (SELECT * EXCLUDE (n) FROM c1 WHERE n < 5),
c2 AS (SELECT *, COUNT(DISTINCT uuid) OVER (PARTITION BY departamento, rango_edad, sexo) AS n FROM r2),
r3 AS (SELECT * EXCLUDE (n) FROM c2 WHERE n < 5),
c3 AS (SELECT *, COUNT(DISTINCT uuid) OVER (PARTITION BY rango_edad, sexo) AS n FROM r3),
r4 AS (SELECT * EXCLUDE (n) FROM c3 WHERE n < 5)
SELECT 'DISTRITO' AS nivel, departamento, provincia, distrito, rango_edad, sexo, fecha_corte, annio_postulacion, escuela, modalidad, pago, idioma, lee, escribe, habla, tiene_discapacidad, tipo_comunidad FROM c0 WHERE n >= 5
UNION ALL SELECT 'PROVINCIA' AS nivel, departamento, provincia, NULL AS distrito, rango_edad, sexo, fecha_corte, annio_postulacion, escuela, modalidad, pago, idioma, lee, escribe, habla, tiene_discapacidad, tipo_comunidad FROM c1 WHERE n >= 5
UNION ALL SELECT 'DEPARTAMENTO' AS nivel, departamento, NULL AS provincia, NULL AS distrito, rango_edad, sexo, fecha_corte, annio_postulacion, escuela, modalidad, pago, idioma, lee, escribe, habla, tiene_discapacidad, tipo_comunidad FROM c2 WHERE n >= 5
UNION ALL SELECT 'PAIS' AS nivel, NULL AS departamento, NULL AS provincia, NULL AS distrito, rango_edad, sexo, fecha_corte, annio_postulacion, escuela, modalidad, pago, idioma, lee, escribe, habla, tiene_discapacidad, tipo_comunidad FROM c3 WHERE n >= 5

SELECT modalidad, idioma, CASE WHEN edad IS NULL THEN 'Sin datos' WHEN edad < 18 THEN 'Menor de 18' WHEN edad <= 25 THEN '18-25' ELSE 'Mayor de 25' END AS rango_edad, COUNT(*) AS cantidad_con_discapacidad
FROM postulantes WHERE tiene_discapacidad = 'SI' GROUP BY ALL

WITH seen AS (
  SELECT ubigeo AS codigo, 'departamento' AS kind, trim(regexp_replace(nfc_normalize(upper(departamento)), '\s+', ' ', 'g')) AS name FROM postulantes
  UNION ALL SELECT ubigeo AS codigo, 'provincia' AS kind, trim(regexp_replace(nfc_normalize(upper(provincia)), '\s+', ' ', 'g')) AS name FROM postulantes
  UNION ALL SELECT ubigeo AS codigo, 'distrito' AS kind, trim(regexp_replace(nfc_normalize(upper(distrito)), '\s+', ' ', 'g')) AS name FROM postulantes
  UNION ALL SELECT ubigeo_origen AS codigo, 'departamento' AS kind, trim(regexp_replace(nfc_normalize(upper(departamento_origen)), '\s+', ' ', 'g')) AS name FROM postulantes
  UNION ALL SELECT ubigeo_origen AS codigo, 'provincia' AS kind, trim(regexp_replace(nfc_normalize(upper(provincia_origen)), '\s+', ' ', 'g')) AS name FROM postulantes
  UNION ALL SELECT ubigeo_origen AS codigo, 'distrito' AS kind, trim(regexp_replace(nfc_normalize(upper(distrito_origen)), '\s+', ' ', 'g')) AS name FROM postulantes
  UNION ALL SELECT ubigeo_ie AS codigo, 'departamento' AS kind, trim(regexp_replace(nfc_normalize(upper(departamento_ie)), '\s+', ' ', 'g')) AS name FROM postulantes
  UNION ALL SELECT ubigeo_ie AS codigo, 'provincia' AS kind, trim(regexp_replace(nfc_normalize(upper(provincia_ie)), '\s+', ' ', 'g')) AS name FROM postulantes
  UNION ALL SELECT ubigeo_ie AS codigo, 'distrito' AS kind, trim(regexp_replace(nfc_normalize(upper(distrito_ie)), '\s+', ' ', 'g')) AS name FROM postulantes
),
ranked AS (
  SELECT codigo, kind, name, ROW_NUMBER() OVER (PARTITION BY codigo, kind ORDER BY COUNT(*) DESC, name) AS i
  FROM seen WHERE codigo IS NOT NULL AND name IS NOT NULL GROUP BY codigo, kind, name
),
r AS (
  SELECT codigo, MAX(CASE WHEN kind = 'departamento' THEN name END) AS departamento, MAX(CASE WHEN kind = 'provincia' THEN name END) AS provincia, MAX(CASE WHEN kind = 'distrito' THEN name END) AS distrito
  FROM ranked WHERE i = 1 GROUP BY codigo
),
u AS (SELECT departamento, provincia, distrito, MIN(codigo) AS codigo FROM r GROUP BY ALL HAVING COUNT(*) = 1)
SELECT p.fecha_corte, p.uuid, p.annio_postulacion, p.escuela, p.modalidad, COALESCE(p.ubigeo, u0.codigo) AS ubigeo, COALESCE(p.departamento, r0.departamento) AS departamento, COALESCE(p.provincia, r0.provincia) AS provincia, COALESCE(p.distrito, r0.distrito) AS distrito, COALESCE(p.ubigeo_origen, u1.codigo) AS ubigeo_origen, COALESCE(p.departamento_origen, r1.departamento) AS departamento_origen, COALESCE(p.provincia_origen, r1.provincia) AS provincia_origen, COALESCE(p.distrito_origen, r1.distrito) AS distrito_origen, COALESCE(p.ubigeo_ie, u2.codigo) AS ubigeo_ie, COALESCE(p.departamento_ie, r2.departamento) AS departamento_ie, COALESCE(p.provincia_ie, r2.provincia) AS provincia_ie, COALESCE(p.distrito_ie, r2.distrito) AS distrito_ie, p.sexo, p.edad, p.pago, p.idioma, p.lee, p.escribe, p.habla, p.tiene_discapacidad, p.tipo_comunidad, p.comunidad,
  CAST(p.departamento IS NULL AND r0.departamento IS NOT NULL AS INTEGER) + CAST(p.provincia IS NULL AND r0.provincia IS NOT NULL AS INTEGER) + CAST(p.distrito IS NULL AND r0.distrito IS NOT NULL AS INTEGER) + CAST(p.departamento_origen IS NULL AND r1.departamento IS NOT NULL AS INTEGER) + CAST(p.provincia_origen IS NULL AND r1.provincia IS NOT NULL AS INTEGER) + CAST(p.distrito_origen IS NULL AND r1.distrito IS NOT NULL AS INTEGER) + CAST(p.departamento_ie IS NULL AND r2.departamento IS NOT NULL AS INTEGER) + CAST(p.provincia_ie IS NULL AND r2.provincia IS NOT NULL AS INTEGER) + CAST(p.distrito_ie IS NULL AND r2.distrito IS NOT NULL AS INTEGER) + CAST(p.ubigeo IS NULL AND u0.codigo IS NOT NULL AS INTEGER) + CAST(p.ubigeo_origen IS NULL AND u1.codigo IS NOT NULL AS INTEGER) + CAST(p.ubigeo_ie IS NULL AND u2.codigo IS NOT NULL AS INTEGER) AS celdas_reparadas
FROM postulantes p
LEFT JOIN r r0 ON r0.codigo = p.ubigeo
LEFT JOIN u u0 ON u0.departamento = trim(regexp_replace(nfc_normalize(upper(p.departamento)), '\s+', ' ', 'g')) AND u0.provincia = trim(regexp_replace(nfc_normalize(upper(p.provincia)), '\s+', ' ', 'g')) AND u0.distrito = trim(regexp_replace(nfc_normalize(upper(p.distrito)), '\s+', ' ', 'g'))
LEFT JOIN r r1 ON r1.codigo = p.ubigeo_origen
LEFT JOIN u u1 ON u1.departamento = trim(regexp_replace(nfc_normalize(upper(p.departamento_origen)), '\s+', ' ', 'g')) AND u1.provincia = trim(regexp_replace(nfc_normalize(upper(p.provincia_origen)), '\s+', ' ', 'g')) AND u1.distrito = trim(regexp_replace(nfc_normalize(upper(p.distrito_origen)), '\s+', ' ', 'g'))
LEFT JOIN r r2 ON r2.codigo = p.ubigeo_ie
LEFT JOIN u u2 ON u2.departamento = trim(regexp_replace(nfc_normalize(upper(p.departamento_ie)), '\s+', ' ', 'g')) AND u2.provincia = trim(regexp_replace(nfc_normalize(upper(p.provincia_ie)), '\s+', ' ', 'g')) AND u2.distrito = trim(regexp_replace(nfc_normalize(upper(p.distrito_ie)), '\s+', ' ', 'g'))

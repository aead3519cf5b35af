WITH p AS (
  SELECT fecha_corte,
    uuid,
    annio_postulacion,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(escuela)), '\s+', ' ', 'g')), '') AS escuela,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(modalidad)), '\s+', ' ', 'g')), '') AS modalidad,
    ubigeo,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(departamento)), '\s+', ' ', 'g')), '') AS departamento,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(provincia)), '\s+', ' ', 'g')), '') AS provincia,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(distrito)), '\s+', ' ', 'g')), '') AS distrito,
    ubigeo_origen,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(departamento_origen)), '\s+', ' ', 'g')), '') AS departamento_origen,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(provincia_origen)), '\s+', ' ', 'g')), '') AS provincia_origen,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(distrito_origen)), '\s+', ' ', 'g')), '') AS distrito_origen,
    ubigeo_ie,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(departamento_ie)), '\s+', ' ', 'g')), '') AS departamento_ie,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(provincia_ie)), '\s+', ' ', 'g')), '') AS provincia_ie,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(distrito_ie)), '\s+', ' ', 'g')), '') AS distrito_ie,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(sexo)), '\s+', ' ', 'g')), '') AS sexo,
    edad,
    pago,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(idioma)), '\s+', ' ', 'g')), '') AS idioma,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(lee)), '\s+', ' ', 'g')), '') AS lee,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(escribe)), '\s+', ' ', 'g')), '') AS escribe,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(habla)), '\s+', ' ', 'g')), '') AS habla,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(tiene_discapacidad)), '\s+', ' ', 'g')), '') AS tiene_discapacidad,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(tipo_comunidad)), '\s+', ' ', 'g')), '') AS tipo_comunidad,
    NULLIF(trim(regexp_replace(nfc_normalize(upper(comunidad)), '\s+', ' ', 'g')), '') AS comunidad
  FROM postulantes
)
SELECT MAX(fecha_corte) AS fecha_corte,
  uuid,
  annio_postulacion,
  escuela,
  modalidad,
  MAX(CASE WHEN ubigeo IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': ubigeo} END).v AS ubigeo,
  MAX(CASE WHEN departamento IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': departamento} END).v AS departamento,
  MAX(CASE WHEN provincia IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': provincia} END).v AS provincia,
  MAX(CASE WHEN distrito IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': distrito} END).v AS distrito,
  MAX(CASE WHEN ubigeo_origen IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': ubigeo_origen} END).v AS ubigeo_origen,
  MAX(CASE WHEN departamento_origen IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': departamento_origen} END).v AS departamento_origen,
  MAX(CASE WHEN provincia_origen IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': provincia_origen} END).v AS provincia_origen,
  MAX(CASE WHEN distrito_origen IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': distrito_origen} END).v AS distrito_origen,
  MAX(CASE WHEN ubigeo_ie IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': ubigeo_ie} END).v AS ubigeo_ie,
  MAX(CASE WHEN departamento_ie IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': departamento_ie} END).v AS departamento_ie,
  MAX(CASE WHEN provincia_ie IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': provincia_ie} END).v AS provincia_ie,
  MAX(CASE WHEN distrito_ie IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': distrito_ie} END).v AS distrito_ie,
  MAX(CASE WHEN sexo IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': sexo} END).v AS sexo,
  MAX(CASE WHEN edad IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': edad} END).v AS edad,
  MAX(CASE WHEN pago IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': pago} END).v AS pago,
  MAX(CASE WHEN idioma IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': idioma} END).v AS idioma,
  MAX(CASE WHEN lee IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': lee} END).v AS lee,
  MAX(CASE WHEN escribe IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': escribe} END).v AS escribe,
  MAX(CASE WHEN habla IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': habla} END).v AS habla,
  MAX(CASE WHEN tiene_discapacidad IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': tiene_discapacidad} END).v AS tiene_discapacidad,
  MAX(CASE WHEN tipo_comunidad IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': tipo_comunidad} END).v AS tipo_comunidad,
  MAX(CASE WHEN comunidad IS NOT NULL THEN {'f': COALESCE(p.fecha_corte, -2147483648), 'v': comunidad} END).v AS comunidad,
  COUNT(*) AS entregas
FROM p GROUP BY uuid, annio_postulacion, escuela, modalidad

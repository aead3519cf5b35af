WITH c AS (
  SELECT cod_contribuyente, trim(regexp_replace(upper(strip_accents(distrito)), '\s+', ' ', 'g')) AS distrito, CASE WHEN regexp_matches(trim(periodo), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(periodo) AS DECIMAL(38,9))) AS INTEGER) END AS periodo, porcentaje_condominio,
    CASE WHEN isfinite(monto_parque_jardin) THEN CAST(CAST(monto_parque_jardin AS VARCHAR) AS DECIMAL(28,6)) END AS parque,
    CASE WHEN isfinite(monto_serenazgo) THEN CAST(CAST(monto_serenazgo AS VARCHAR) AS DECIMAL(28,6)) END AS serenazgo,
    CASE WHEN isfinite(monto_residuos_solidos) THEN CAST(CAST(monto_residuos_solidos AS VARCHAR) AS DECIMAL(28,6)) END AS residuos,
    CASE WHEN isfinite(monto_barrido_calles) THEN CAST(CAST(monto_barrido_calles AS VARCHAR) AS DECIMAL(28,6)) END AS barrido,
    CASE WHEN isfinite(descuento_tope_serenazgo) THEN CAST(CAST(descuento_tope_serenazgo AS VARCHAR) AS DECIMAL(28,6)) END AS desc1,
    CASE WHEN isfinite(descuento_tope__parque_jardin) THEN CAST(CAST(descuento_tope__parque_jardin AS VARCHAR) AS DECIMAL(28,6)) END AS desc2
  FROM arbitrios_jm
)
SELECT CASE GROUPING(distrito, periodo) WHEN 0 THEN 'DISTRITO_PERIODO' WHEN 1 THEN 'DISTRITO' WHEN 2 THEN 'PERIODO' ELSE 'TOTAL' END AS nivel,
  distrito, periodo, COUNT(*) AS filas, COUNT(DISTINCT cod_contribuyente) AS contribuyentes,
  CAST(round(COALESCE(SUM(parque), 0), 2) AS DOUBLE) AS parque, CAST(round(COALESCE(SUM(serenazgo), 0), 2) AS DOUBLE) AS serenazgo,
  CAST(round(COALESCE(SUM(residuos), 0), 2) AS DOUBLE) AS residuos, CAST(round(COALESCE(SUM(barrido), 0), 2) AS DOUBLE) AS barrido,
  CAST(round(COALESCE(SUM(desc1), 0) + COALESCE(SUM(desc2), 0), 2) AS DOUBLE) AS descuentos,
  CAST(round(COALESCE(SUM(parque), 0) + COALESCE(SUM(serenazgo), 0) + COALESCE(SUM(residuos), 0) + COALESCE(SUM(barrido), 0) - COALESCE(SUM(desc1), 0) - COALESCE(SUM(desc2), 0), 2) AS DOUBLE) AS neto
FROM c GROUP BY CUBE (distrito, periodo)

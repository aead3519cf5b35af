WITH c AS (
  SELECT cod_contribuyente, trim(regexp_replace(upper(strip_accents(distrito)), '\s+', ' ', 'g')) AS distrito, CASE WHEN regexp_matches(trim(periodo), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(periodo) AS DECIMAL(38,9))) AS INTEGER) END AS periodo, porcentaje_condominio,
    CASE WHEN isfinite(monto_parque_jardin) THEN CAST(CAST(monto_parque_jardin AS VARCHAR) AS DECIMAL(28,6)) END AS parque,
    CASE WHEN isfinite(monto_serenazgo) THEN CAST(CAST(monto_serenazgo AS VARCHAR) AS DECIMAL(28,6)) END AS serenazgo,
    CASE WHEN isfinite(monto_residuos_solidos) THEN CAST(CAST(monto_residuos_solidos AS VARCHAR) AS DECIMAL(28,6)) END AS residuos,
    CASE WHEN isfinite(monto_barrido_calles) THEN CAST(CAST(monto_barrido_calles AS VARCHAR) AS DECIMAL(28,6)) END AS barrido,
    CASE WHEN isfinite(descuento_tope_serenazgo) THEN CAST(CAST(descuento_tope_serenazgo AS VARCHAR) AS DECIMAL(28,6)) END AS desc1,
    CASE WHEN isfinite(descuento_tope__parque_jardin) THEN CAST(CAST(descuento_tope__parque_jardin AS VARCHAR) AS DECIMAL(28,6)) END AS desc2
  FROM arbitrios_jm
),
y AS (
  SELECT cod_contribuyente, distrito, periodo, COUNT(*) AS filas, COALESCE(SUM(serenazgo), 0) AS serenazgo, COUNT(serenazgo) AS valores, COALESCE(SUM(parque), 0) + COALESCE(SUM(serenazgo), 0) + COALESCE(SUM(residuos), 0) + COALESCE(SUM(barrido), 0) AS total
  FROM c WHERE periodo IS NOT NULL GROUP BY ALL
),
k AS (SELECT cod_contribuyente, distrito, periodo FROM y UNION SELECT cod_contribuyente, distrito, periodo + 1 FROM y),
j AS (
  SELECT k.*, COALESCE(a.filas, 0) AS filas_antes, COALESCE(b.filas, 0) AS filas, COALESCE(a.serenazgo, 0) AS s0, COALESCE(b.serenazgo, 0) AS s1,
    COALESCE(a.valores, 0) AS v0, COALESCE(b.valores, 0) AS v1, COALESCE(a.total, 0) AS t0, COALESCE(b.total, 0) AS t1
  FROM k
  LEFT JOIN y a ON a.cod_contribuyente = k.cod_contribuyente AND a.distrito IS NOT DISTINCT FROM k.distrito AND a.periodo = k.periodo - 1
  LEFT JOIN y b ON b.cod_contribuyente = k.cod_contribuyente AND b.distrito IS NOT DISTINCT FROM k.distrito AND b.periodo = k.periodo
)
SELECT cod_contribuyente, distrito, periodo, filas_antes, filas, CAST(round(s0, 2) AS DOUBLE) AS serenazgo_antes, CAST(round(s1, 2) AS DOUBLE) AS serenazgo,
  CAST(sign(s0) * ((abs(CAST(s0 * 1000000 AS HUGEINT)) * 2 + 10000 * v0) // (20000 * NULLIF(v0, 0))) / 100 AS DOUBLE) AS media_serenazgo_antes,
  CAST(sign(s1) * ((abs(CAST(s1 * 1000000 AS HUGEINT)) * 2 + 10000 * v1) // (20000 * NULLIF(v1, 0))) / 100 AS DOUBLE) AS media_serenazgo,
  CAST(round(t0, 2) AS DOUBLE) AS total_antes, CAST(round(t1, 2) AS DOUBLE) AS total, CAST(round(s1 - s0, 2) AS DOUBLE) AS variacion_serenazgo, CAST(round(t1 - t0, 2) AS DOUBLE) AS variacion,
  CASE WHEN filas_antes = 0 THEN 'ALTA' WHEN filas = 0 THEN 'CESE' WHEN t1 > t0 THEN 'SUBE' WHEN t1 < t0 THEN 'BAJA' ELSE 'IGUAL' END AS estado
FROM j WHERE periodo > (SELECT MIN(periodo) FROM y) AND periodo <= (SELECT MAX(periodo) FROM y)

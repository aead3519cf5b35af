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
x AS (
  SELECT cod_contribuyente, distrito, periodo, porcentaje_condominio, 'monto_parque_jardin' AS concepto, parque AS monto FROM c WHERE parque IS NOT NULL
  UNION ALL SELECT cod_contribuyente, distrito, periodo, porcentaje_condominio, 'monto_serenazgo' AS concepto, serenazgo AS monto FROM c WHERE serenazgo IS NOT NULL
  UNION ALL SELECT cod_contribuyente, distrito, periodo, porcentaje_condominio, 'monto_residuos_solidos' AS concepto, residuos AS monto FROM c WHERE residuos IS NOT NULL
  UNION ALL SELECT cod_contribuyente, distrito, periodo, porcentaje_condominio, 'monto_barrido_calles' AS concepto, barrido AS monto FROM c WHERE barrido IS NOT NULL
),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY distrito, periodo, porcentaje_condominio, concepto ORDER BY monto) - 1 AS i,
    COUNT(*) OVER (PARTITION BY distrito, periodo, porcentaje_condominio, concepto) AS n
  FROM x
),
q AS (
  SELECT *, MAX(CASE WHEN i = n // 4 THEN monto END) OVER g AS q1, MAX(CASE WHEN i = 3 * n // 4 THEN monto END) OVER g AS q3
  FROM o WINDOW g AS (PARTITION BY distrito, periodo, porcentaje_condominio, concepto)
)
SELECT cod_contribuyente, distrito, periodo, porcentaje_condominio, concepto, CAST(monto AS DOUBLE) AS monto,
  CAST(q3 + 3 * (q3 - q1) AS DOUBLE) AS limite, n AS comparables
FROM q WHERE monto > q3 + 3 * (q3 - q1)

WITH c AS (SELECT cod_contribuyente, CASE WHEN regexp_matches(trim(periodo), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(periodo) AS DECIMAL(38,9))) AS INTEGER) END AS periodo FROM arbitrios_jm),
starts AS (
  SELECT DISTINCT cod_contribuyente, periodo AS desde FROM c
  WHERE periodo IS NOT NULL AND (cod_contribuyente, periodo - 1) NOT IN (SELECT (cod_contribuyente, periodo) FROM c WHERE periodo IS NOT NULL)
),
bounds AS (SELECT *, LEAD(desde) OVER (PARTITION BY cod_contribuyente ORDER BY desde) AS next_start FROM starts),
spells AS (
  SELECT b.cod_contribuyente, desde, MAX(periodo) AS hasta, COUNT(*) AS filas
  FROM bounds b JOIN c ON c.cod_contribuyente = b.cod_contribuyente AND periodo >= desde AND (next_start IS NULL OR periodo < next_start)
  GROUP BY b.cod_contribuyente, desde
)
SELECT cod_contribuyente, ROW_NUMBER() OVER w AS tramo, COUNT(*) OVER (PARTITION BY cod_contribuyente) AS tramos, desde, hasta, filas,
  desde - LAG(hasta) OVER w - 1 AS anios_sin_cobro
FROM spells WINDOW w AS (PARTITION BY cod_contribuyente ORDER BY desde)

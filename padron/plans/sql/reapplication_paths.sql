WITH p AS (
  SELECT DISTINCT uuid, annio_postulacion AS y, trim(regexp_replace(nfc_normalize(upper(escuela)), '\s+', ' ', 'g')) AS e
  FROM postulantes WHERE annio_postulacion IS NOT NULL AND escuela IS NOT NULL
),
s AS (
  SELECT a.uuid, a.e AS escuela_anterior, b.e AS escuela_siguiente, b.y - a.y AS gap
  FROM p a JOIN p b ON a.uuid = b.uuid AND b.y = (SELECT MIN(c.y) FROM p c WHERE c.uuid = a.uuid AND c.y > a.y)
)
SELECT escuela_anterior, escuela_siguiente, COUNT(*) AS pasos, COUNT(DISTINCT uuid) AS postulantes, AVG(gap) AS anios_promedio,
  100 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY escuela_anterior) AS pct_pasos
FROM s GROUP BY escuela_anterior, escuela_siguiente

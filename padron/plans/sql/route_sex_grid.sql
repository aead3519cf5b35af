WITH m AS (SELECT DISTINCT modalidad FROM postulantes), s AS (SELECT DISTINCT sexo FROM postulantes),
c AS (SELECT modalidad, sexo, COUNT(*) AS cantidad FROM postulantes GROUP BY modalidad, sexo)
SELECT m.modalidad, s.sexo, COALESCE(c.cantidad, 0) AS cantidad FROM m CROSS JOIN s LEFT JOIN c ON m.modalidad = c.modalidad AND s.sexo = c.sexo

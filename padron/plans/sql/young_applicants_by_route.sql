SELECT modalidad, COUNT(*) AS count FROM postulantes WHERE edad BETWEEN 18 AND 22 GROUP BY modalidad

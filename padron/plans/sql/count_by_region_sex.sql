SELECT departamento, sexo, COUNT(*) AS count FROM postulantes GROUP BY ALL

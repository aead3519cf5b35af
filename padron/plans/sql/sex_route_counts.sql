SELECT sexo, modalidad, COUNT(*) AS cantidad FROM postulantes GROUP BY ALL

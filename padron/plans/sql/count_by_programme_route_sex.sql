SELECT escuela, modalidad, sexo, COUNT(*) AS cantidad FROM postulantes GROUP BY ALL

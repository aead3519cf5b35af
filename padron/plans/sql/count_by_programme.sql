SELECT escuela, COUNT(*) AS count FROM postulantes GROUP BY escuela

SELECT 'postulantes' AS tabla, COUNT(*) AS filas FROM postulantes UNION ALL SELECT 'arbitrios_jm', COUNT(*) FROM arbitrios_jm

SELECT idioma, lee, escribe, habla, COUNT(*) AS total, AVG(edad) AS edad_promedio FROM postulantes GROUP BY idioma, lee, escribe, habla

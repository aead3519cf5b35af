WITH v AS (SELECT idioma, lee, escribe, habla, COUNT(*) AS total, AVG(edad) AS edad_promedio FROM postulantes GROUP BY idioma, lee, escribe, habla),
g AS (SELECT escuela, idioma, lee, escribe, habla, COUNT(*) AS n, AVG(edad) AS m FROM postulantes
      WHERE edad IS NOT NULL AND idioma IS NOT NULL AND lee IS NOT NULL AND escribe IS NOT NULL AND habla IS NOT NULL
      GROUP BY escuela, idioma, lee, escribe, habla HAVING COUNT(*) >= 5)
SELECT g.escuela, g.idioma, g.lee, g.escribe, g.habla, g.n AS estudiantes_perfil, v.total AS total_perfil_linguistico, v.edad_promedio AS edad_prom_perfil,
CAST(round(CAST(CAST((g.m) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS edad_prom_carrera_perfil, CAST(round(CAST(CAST((g.n * 100.0 / v.total) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_carrera_en_perfil, g.lee || '-' || g.escribe || '-' || g.habla AS codigo_habilidades
FROM g JOIN v ON g.idioma = v.idioma AND g.lee = v.lee AND g.escribe = v.escribe AND g.habla = v.habla

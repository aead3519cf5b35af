SELECT uuid, escuela, upper(escuela) AS escuela_mayuscula, lower(departamento) AS departamento_minuscula, CAST(length(escuela) AS INTEGER) AS longitud_carrera,
substr(uuid, 1, 4) AS prefijo_uuid, departamento || ' - ' || escuela AS ubicacion_carrera,
CASE WHEN sexo = 'MASCULINO' THEN 'M' WHEN sexo = 'FEMENINO' THEN 'F' ELSE 'N/A' END AS sexo_abrev, replace(escuela, 'INGENIERÍA', 'ING.') AS carrera_abrev
FROM postulantes WHERE length(escuela) > 10

SELECT departamento, escuela, sexo, modalidad FROM postulantes ORDER BY departamento ASC NULLS FIRST, escuela ASC NULLS FIRST

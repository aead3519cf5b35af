SELECT escuela, departamento, modalidad FROM postulantes WHERE sexo = 'FEMENINO' AND departamento IN ('LIMA', 'AREQUIPA', 'CUSCO') AND tiene_discapacidad = 'NO'

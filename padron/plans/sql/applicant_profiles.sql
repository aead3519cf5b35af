SELECT uuid, escuela, modalidad, sexo, edad, departamento FROM postulantes

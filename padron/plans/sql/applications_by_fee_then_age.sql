SELECT uuid, escuela, edad, pago, departamento FROM postulantes ORDER BY pago DESC NULLS LAST, edad ASC NULLS FIRST

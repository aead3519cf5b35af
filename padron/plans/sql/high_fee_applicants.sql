SELECT uuid, escuela, departamento, pago, edad FROM postulantes WHERE pago > 200

SELECT uuid, escuela, modalidad, pago, edad FROM postulantes

SELECT * FROM postulantes WHERE escuela = 'INGENIERÍA CIVIL' AND pago > 100 AND edad BETWEEN 18 AND 25

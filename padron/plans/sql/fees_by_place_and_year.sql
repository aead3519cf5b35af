SELECT departamento, provincia, annio_postulacion AS anio_postulacion, CAST(SUM(COALESCE(pago, 0)) AS DOUBLE) AS suma_pagos FROM postulantes GROUP BY departamento, provincia, annio_postulacion

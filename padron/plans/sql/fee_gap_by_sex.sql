WITH g AS (SELECT escuela, COALESCE(AVG(CASE WHEN sexo = 'MASCULINO' THEN pago END), 0) AS m, COALESCE(AVG(CASE WHEN sexo = 'FEMENINO' THEN pago END), 0) AS f
FROM postulantes WHERE pago > 0 GROUP BY escuela)
SELECT escuela, m AS pago_prom_masculino, f AS pago_prom_femenino, CASE WHEN f > 0 THEN CAST(round(CAST(CAST((m / f) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) ELSE 0.0 END AS ratio_m_f, m - f AS diferencia_pagos FROM g

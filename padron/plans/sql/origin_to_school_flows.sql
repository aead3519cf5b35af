SELECT distrito_origen, distrito_ie, tipo_comunidad, COUNT(*) AS cantidad FROM postulantes GROUP BY ALL

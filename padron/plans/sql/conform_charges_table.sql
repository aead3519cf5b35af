SELECT cod_contribuyente, distrito, CASE WHEN regexp_matches(trim(periodo), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(periodo) AS DECIMAL(38,9))) AS INTEGER) END AS periodo, periodo AS periodo_texto, porcentaje_condominio, monto_parque_jardin, monto_serenazgo,
monto_residuos_solidos, monto_barrido_calles, descuento_tope_serenazgo, descuento_tope__parque_jardin FROM arbitrios_jm

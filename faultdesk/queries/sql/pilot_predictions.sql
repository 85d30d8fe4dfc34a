SELECT
    *,
    ['DESPACHAR_CUADRILLA', 'ESPERAR_AUTORRESTABLECIMIENTO', 'TECNICO_URGENTE'] AS acciones,
    list_max([p_despachar, p_esperar, p_urgente]) AS score,
    acciones[list_position([p_despachar, p_esperar, p_urgente], score)] AS prediccion,
    list_contains(acciones, decision_analista) AS juzgado
FROM pilot_scores
WHERE NOT (isnan(p_despachar) OR isnan(p_esperar) OR isnan(p_urgente))

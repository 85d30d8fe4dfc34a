WITH cells AS (
    FROM ticket_export
    UNPIVOT INCLUDE NULLS (valor FOR columna IN (COLUMNS(* EXCLUDE (fila_id))))
),
readable AS (
    SELECT fila_id, map(list(columna), list(nullif(trim(valor, ' '), ''))) AS text
    FROM cells ANTI JOIN {{landing_cast_errors}} USING (fila_id, columna)
    GROUP BY fila_id
)
SELECT * EXCLUDE (fila_id, archivo, canal_origen, text) REPLACE (
    text['clientes_afectados']::INTEGER AS clientes_afectados,
    text['cantidad_nodos']::INTEGER AS cantidad_nodos,
    text['cantidad_arpones']::INTEGER AS cantidad_arpones,
    text['adjuntos']::INTEGER AS adjuntos,
    text['nodos_sector_en_bateria']::INTEGER AS nodos_sector_en_bateria,
    text['delta_correlacion_min']::INTEGER AS delta_correlacion_min,
    text['tiempo_resolucion_min']::INTEGER AS tiempo_resolucion_min,
    text['fuente_voltaje']::DOUBLE AS fuente_voltaje,
    text['fuente_amperaje']::DOUBLE AS fuente_amperaje,
    text['nodo_vip']::BOOLEAN AS nodo_vip,
    text['existe_en_cacti']::BOOLEAN AS existe_en_cacti,
    text['flag_en_bateria']::BOOLEAN AS flag_en_bateria,
    text['restablecio_autonomo']::BOOLEAN AS restablecio_autonomo,
    text['correlacion_grafica_monitoreo']::BOOLEAN AS correlacion_grafica_monitoreo,
    text['falla_simultanea_nodo_arpon']::BOOLEAN AS falla_simultanea_nodo_arpon,
    text['requiere_notificacion']::BOOLEAN AS requiere_notificacion,
    text['hora_caida']::TIMESTAMP AS hora_caida,
    text['hora_restablecimiento']::TIMESTAMP AS hora_restablecimiento
)
FROM (SELECT fila_id, nullif(COLUMNS(* EXCLUDE (fila_id)), '') FROM ticket_export)
JOIN readable USING (fila_id)

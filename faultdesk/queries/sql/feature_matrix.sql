WITH gold AS MATERIALIZED (SELECT *, row_number() OVER () AS fila FROM {{gold_decisions}}),
cells AS (
    SELECT fila, place, if(isfinite(value), value, NULL) AS x
    FROM gold, unnest([
        elementos_afectados, cantidad_nodos, cantidad_arpones, clientes_afectados, fuente_voltaje,
        fuente_amperaje, nodos_sector_en_bateria, delta_correlacion_min, tiempo_resolucion_min,
        pct_autorrestablecimiento_sector, n_fallas_sector
    ]) WITH ORDINALITY AS numbers (value, place)
),
scales AS (
    SELECT place, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), NULL) AS deviation
    FROM cells
    GROUP BY place
),
scaled AS (
    SELECT fila, list(coalesce((x - mean) / deviation, 0) ORDER BY place) AS numbers
    FROM cells JOIN scales USING (place)
    GROUP BY fila
)
SELECT
    ticket,
    list_position(
        ['DESPACHAR_CUADRILLA', 'ESPERAR_AUTORRESTABLECIMIENTO', 'TECNICO_URGENTE'],
            accion_recomendada
    ) - 1 AS etiqueta,
    numbers || [if(flag, 1, 0) FOR flag IN flatten([
        [
            nodo_vip, existe_en_cacti, flag_en_bateria, correlacion_grafica_monitoreo,
            falla_simultanea_nodo_arpon, requiere_notificacion
        ],
        [region = v FOR v IN known_region],
        [tecnologia = v FOR v IN known_tecnologia],
        [impacto = v FOR v IN known_impacto],
        [urgencia = v FOR v IN known_urgencia],
        [fuente_monitoreo = v FOR v IN known_fuente_monitoreo]
    ])] AS entradas
FROM gold JOIN scaled USING (fila), {{learned_categories}}

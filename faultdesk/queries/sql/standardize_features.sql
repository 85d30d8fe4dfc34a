SELECT * EXCLUDE (fila)
FROM (
    SELECT fila, ticket, variable,
        if(min(x) OVER v = max(x) OVER v, 0 * x, (x - avg(x) OVER v) / stddev_pop(x) OVER v) AS z
    FROM {{numeric_cells}}
    WINDOW v AS (PARTITION BY variable)
) PIVOT (first(z) FOR variable IN (
    'elementos_afectados', 'cantidad_nodos', 'cantidad_arpones', 'clientes_afectados',
    'fuente_voltaje', 'fuente_amperaje', 'nodos_sector_en_bateria', 'delta_correlacion_min',
    'tiempo_resolucion_min', 'pct_autorrestablecimiento_sector', 'n_fallas_sector'
))

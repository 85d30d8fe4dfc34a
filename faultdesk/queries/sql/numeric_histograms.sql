WITH cells AS (
    FROM {{numeric_cells}}
    WHERE x IS NOT NULL AND variable IN (
        'clientes_afectados', 'elementos_afectados', 'tiempo_resolucion_min',
        'delta_correlacion_min', 'fuente_voltaje', 'nodos_sector_en_bateria',
        'pct_autorrestablecimiento_sector', 'n_fallas_sector'
    )
),
bins AS (
    SELECT
        variable,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
        unnest(range(1, 31))::INTEGER AS bin
    FROM cells
    GROUP BY variable
)
SELECT
    variable,
    bin,
    lo + (bin - 1) * (hi - lo) / 30 AS desde,
    lo + bin * (hi - lo) / 30 AS hasta,
    count(*) FILTER (bin = least(30, 1 + floor(30 * (x - lo) / (hi - lo)))) AS cantidad
FROM bins JOIN cells USING (variable)
GROUP BY variable, bin, lo, hi

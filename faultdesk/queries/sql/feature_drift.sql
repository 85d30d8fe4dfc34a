WITH cells AS (
    FROM (
        SELECT strftime(hora_caida, '%Y-%m') AS mes, COLUMNS([
            'elementos_afectados', 'cantidad_nodos', 'cantidad_arpones', 'clientes_afectados',
            'fuente_voltaje', 'fuente_amperaje', 'nodos_sector_en_bateria', 'delta_correlacion_min',
            'tiempo_resolucion_min', 'nodo_vip', 'existe_en_cacti', 'flag_en_bateria',
            'correlacion_grafica_monitoreo', 'falla_simultanea_nodo_arpon', 'requiere_notificacion',
            'region', 'tecnologia', 'impacto', 'urgencia', 'fuente_monitoreo'
        ])::VARCHAR
        FROM {{valid_tickets}}
    ) UNPIVOT INCLUDE NULLS (text FOR variable IN (COLUMNS(* EXCLUDE (mes))))
),
usable AS (
    SELECT *, if(regexp_matches(variable, 'afectados|^cantidad|aje$|^nodos|_min$'),
        TRY_CAST(text AS DOUBLE), NULL) AS x
    FROM cells
    WHERE text IS NOT NULL AND coalesce(isfinite(x), true)
),
comparisons AS (
    SELECT DISTINCT variable, mes, min(mes) OVER () AS base FROM cells QUALIFY mes > base
),
frequencies AS (
    SELECT c.variable, c.mes, text, x, count(*) FILTER (u.mes = base) AS in_base,
        count(*) FILTER (u.mes = c.mes) AS in_month
    FROM comparisons c LEFT JOIN usable u ON u.variable = c.variable AND u.mes IN (c.mes, base)
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        (sum(in_base) OVER whole)::BIGINT AS n_base,
        (sum(in_month) OVER whole)::BIGINT AS n_mes,
        abs(in_base / n_base - in_month / n_mes) AS gap,
        abs(sum(in_base) OVER below / n_base - sum(in_month) OVER below / n_mes) AS cumulative_gap
    FROM frequencies
    WINDOW whole AS (PARTITION BY variable, mes), below AS (PARTITION BY variable, mes ORDER BY x)
)
SELECT
    variable, mes, n_base, n_mes,
    CASE WHEN n_base * n_mes = 0 THEN NULL WHEN count(x) > 0 THEN max(cumulative_gap)
        ELSE sum(gap) / 2 END AS distancia
FROM gaps
GROUP BY variable, mes, n_base, n_mes

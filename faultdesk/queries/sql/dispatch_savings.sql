SELECT
    region,
    strftime(hora_caida, '%Y-%m') AS mes,
    count(*) AS n_tickets,
    count(*) FILTER (dispatched) AS n_despachos,
    count(*) FILTER (dispatched AND restablecio_autonomo) AS n_en_vano,
    count(*) FILTER (dispatched AND restablecio_autonomo AND rama = 2) AS n_evitables,
    count(*) FILTER (false_wait) AS n_falsas_esperas,
    coalesce(sum(clientes_afectados::BIGINT * tiempo_resolucion_min)
        FILTER (false_wait AND clientes_afectados > 0), 0)::BIGINT AS minutos_cliente_en_riesgo
FROM (
    SELECT
        *,
        accion_recomendada IN ('DESPACHAR_CUADRILLA', 'TECNICO_URGENTE') AS dispatched,
        rama = 2 AND NOT restablecio_autonomo AS false_wait
    FROM {{valid_tickets}}
)
GROUP BY ALL

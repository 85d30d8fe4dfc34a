SELECT
    count(*) AS total_tickets,
    count_if(requiere_notificacion IS TRUE)::BIGINT AS total_con_notificacion,
    sum(clientes_afectados)::BIGINT AS total_clientes_afectados,
    round(10 * sum(tiempo_resolucion_min) / count(*)) / 10 AS tiempo_resolucion_prom_min,
    count_if(accion_recomendada = 'TECNICO_URGENTE')::BIGINT AS total_tecnico_urgente,
    count_if(accion_recomendada = 'DESPACHAR_CUADRILLA')::BIGINT AS total_despachar,
    total_tickets - total_tecnico_urgente - total_despachar AS total_esperar,
    count_if(nodo_vip IS TRUE)::BIGINT AS total_nodos_vip,
    round(sum(round(10000 * pct_autorrestablecimiento_sector)) / count(*)) / 100
        AS pct_autorres_global
FROM {{gold_decisions}}

SELECT
    prioridad,
    count(*) AS n_tickets,
    round(sum(clientes_afectados) / count(clientes_afectados))::INTEGER AS clientes_prom,
    sum(clientes_afectados)::BIGINT AS clientes_total,
    count(*) FILTER (nodo_vip) AS n_vip,
    min(mensaje) AS ejemplo_mensaje
FROM {{alert_queue}}
GROUP BY prioridad

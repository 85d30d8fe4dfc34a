SELECT
    grupo_whatsapp,
    count(*) AS n_notificaciones,
    sum(clientes_afectados)::BIGINT AS clientes_total,
    count(*) FILTER (prioridad = 'P1') AS n_p1,
    count(*) FILTER (prioridad = 'P2') AS n_p2,
    count(*) FILTER (prioridad = 'P3') AS n_p3,
    count(*) FILTER (nodo_vip) AS n_vip
FROM {{alert_queue}}
GROUP BY grupo_whatsapp

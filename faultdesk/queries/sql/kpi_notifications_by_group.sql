SELECT
    grupo_whatsapp,
    region,
    count(*) AS n_notificaciones,
    sum(clientes_afectados)::BIGINT AS clientes_afectados_total,
    count(*) FILTER (impacto = 'Critico') AS n_criticos,
    count(*) FILTER (nodo_vip) AS n_vip
FROM {{alert_queue}}
GROUP BY ALL

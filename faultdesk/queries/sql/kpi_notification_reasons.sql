SELECT
    region,
    count(*) AS total_notificaciones,
    count(*) FILTER (motivo_notificacion LIKE '%VIP%') AS por_nodo_vip,
    count(*) FILTER (motivo_notificacion LIKE '%CLIENTES%') AS por_clientes_gt_2000,
    count(*) FILTER (motivo_notificacion LIKE '%IMPACTO%') AS por_impacto_alto_critico,
    count(*) FILTER (motivo_notificacion LIKE '%URGENCIA%') AS por_urgencia_alta_critica
FROM {{alert_queue}}
GROUP BY region

SELECT
    ticket,
    'GRP_NOC_' || region AS grupo_whatsapp,
    prioridad,
    accion AS accion_recomendada,
    region, ciudad, tecnologia, clientes_afectados, impacto, urgencia, nodo_vip, flag_en_bateria,
    n_fallas_sector, tiempo_resolucion_min,
    concat_ws(' | ',
        if(nodo_vip, 'NODO_VIP', NULL),
        if(clientes_afectados > 2000, format('MAS_2000_CLIENTES({})', clientes_afectados), NULL),
        MAP {'Alto': 'IMPACTO_ALTO', 'Critico': 'IMPACTO_CRITICO'}[impacto],
        MAP {'Alta': 'URGENCIA_ALTA', 'Critica': 'URGENCIA_CRITICA'}[urgencia]
    ) AS motivo_notificacion,
    format(
        '[NOC-{}] Ticket: {} | Ciudad: {} ({}) | Tec: {} | Accion: {} | Clientes afectados: {}'
            || ' | Impacto: {} | Urgencia: {} | Motivo: {}',
        prioridad, ticket, ciudad, region, tecnologia, accion, clientes_afectados,
        impacto, urgencia, motivo_notificacion
    ) AS mensaje
FROM {{valid_tickets}} t
JOIN {{stream_sector_stats}} s ON t.cable_padre IS NOT DISTINCT FROM s.cable_padre
WHERE requiere_notificacion

SELECT ticket, grupo_whatsapp AS grupo, prioridad, 'simulado' AS status,
    mensaje[:80] AS mensaje_preview
FROM {{alert_queue}}
WHERE prioridad = 'P1'
ORDER BY clientes_afectados DESC NULLS LAST, ticket, mensaje NULLS LAST, grupo NULLS LAST
LIMIT 10

SELECT DISTINCT ON (ticket) ticket, grupo_whatsapp, prioridad, clientes_afectados, n_intentos
FROM {{alert_queue}} JOIN {{alert_delivery_report}} USING (ticket)
WHERE estado = 'pendiente'
ORDER BY prioridad, clientes_afectados DESC NULLS LAST, grupo_whatsapp NULLS LAST

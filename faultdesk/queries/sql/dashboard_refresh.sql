SELECT
    unnest([
        'Total tickets', 'Tickets con notificacion requerida', 'Total clientes afectados',
        'Tiempo resolucion promedio (min)', 'Tickets TECNICO_URGENTE'
    ]) AS KPI,
    unnest([
        total_tickets::VARCHAR, coalesce(total_con_notificacion, 0)::VARCHAR,
        total_clientes_afectados::VARCHAR, printf('%.1f', tiempo_resolucion_prom_min),
        coalesce(total_tecnico_urgente, 0)::VARCHAR
    ]) AS Valor
FROM {{kpi_executive_summary}}

SELECT DISTINCT
    ticket, hora_caida, alarma_id, inicio,
    abs(date_sub('minute', hora_caida, inicio))::INTEGER AS delta_correlacion_min
FROM {{assessed_tickets}}
JOIN monitor_alarms USING (cabecera, interfaz)
WHERE ticket IS NOT NULL AND tecnologia IN ('HFC', 'GPON') AND interfaz != ''
    AND inicio > hora_caida - INTERVAL 8 MINUTES AND inicio < hora_caida + INTERVAL 8 MINUTES

SELECT DISTINCT ON (ticket, t.cabecera, t.interfaz, hora_caida)
    ticket,
    t.cabecera,
    t.interfaz,
    hora_caida,
    alarma_id,
    abs(date_sub('minute', hora_caida, inicio))::INTEGER AS delta_correlacion_min,
    (abs(date_sub('minute', hora_caida, inicio)) <= 7) IS TRUE AS correlacion_grafica_monitoreo
FROM {{valid_tickets}} t
LEFT JOIN monitor_alarms a
    ON a.cabecera = t.cabecera AND a.interfaz = t.interfaz
    AND inicio BETWEEN hora_caida - INTERVAL 4 HOURS AND hora_caida + INTERVAL 4 HOURS
WHERE t.cabecera != '' AND t.interfaz != ''
ORDER BY abs(epoch_us(inicio) - epoch_us(hora_caida)), alarma_id

SELECT DISTINCT alarma_id, cabecera, interfaz, cable_padre, inicio, elementos
FROM monitor_alarms a
WHERE cabecera != '' AND interfaz != '' AND NOT EXISTS (
    FROM {{assessed_tickets}} t
    WHERE t.cabecera = a.cabecera AND t.interfaz = a.interfaz
        AND ticket IS NOT NULL AND tecnologia IN ('HFC', 'GPON')
        AND inicio >= hora_caida - INTERVAL 4 HOURS
        AND (
            inicio <= hora_caida + INTERVAL 4 HOURS
            OR inicio <= hora_restablecimiento
            OR hora_restablecimiento IS NULL
        )
)

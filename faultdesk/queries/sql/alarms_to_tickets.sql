WITH cities AS (SELECT *, row_number() OVER (ORDER BY region, ciudad) - 1 AS gi FROM service_cities)
SELECT * FROM tickets_noc WHERE false
UNION ALL BY NAME
SELECT DISTINCT
    printf('TKT-%06d', alarma_id) AS ticket,
    region, departamento, ciudad, interfaz, cable_padre, descripcion,
    MAP {1: 'HFC', 2: 'GPON'}[cod_tecnologia] AS tecnologia,
    MAP {1: 'CACTI', 2: 'ZABBIX'}[cod_tecnologia] AS fuente_monitoreo,
    MAP {1: cabecera}[cod_tecnologia] AS cmts,
    MAP {2: cabecera}[cod_tecnologia] AS olt,
    MAP {1: elementos, 2: 0}[cod_tecnologia] AS cantidad_nodos,
    MAP {1: 0, 2: elementos}[cod_tecnologia] AS cantidad_arpones,
    MAP {1: 'Bajo', 2: 'Medio', 3: 'Alto', 4: 'Critico'}[cod_impacto] AS impacto,
    MAP {1: 'Baja', 2: 'Media', 3: 'Alta', 4: 'Critica'}[cod_urgencia] AS urgencia,
    'GRP_NOC_' || region AS grupo_whatsapp,
    format('{} ({}) en {}', descripcion, tecnologia, ciudad) AS resumen,
    inicio AS hora_caida,
    inicio + to_minutes(duracion_min) AS hora_restablecimiento,
    duracion_min AS tiempo_resolucion_min
FROM monitor_alarms JOIN cities USING (gi)

SELECT
    grouping(region) = 1 AS todas_regiones,
    grouping(tecnologia) = 1 AS todas_tecnologias,
    region,
    tecnologia,
    count(*) AS total_tickets,
    count(*) FILTER (rama = 1) AS total_despachar,
    count(*) FILTER (rama = 2) AS total_esperar,
    count(*) FILTER (rama = 3) AS total_tecnico_urgente,
    count(*) FILTER (requiere_notificacion) AS total_con_notificacion,
    sum(clientes_afectados)::BIGINT AS total_clientes_afectados,
    round(10 * sum(tiempo_resolucion_min) / count(*)) / 10 AS tiempo_resolucion_prom_min
FROM {{valid_tickets}}
GROUP BY CUBE (region, tecnologia)
HAVING count(*) > 0

SELECT
    cable_padre,
    n_fallas_sector AS max_fallas_sector,
    count(*) AS n_tickets,
    sum(clientes_afectados)::BIGINT AS clientes_afectados_total,
    round(10 * sum(tiempo_resolucion_min) / count(*)) / 10 AS tiempo_prom_resolucion_min,
    min(region) AS region_principal
FROM {{gold_decisions}}
GROUP BY cable_padre, n_fallas_sector
ORDER BY n_tickets DESC, cable_padre NULLS LAST
LIMIT 10

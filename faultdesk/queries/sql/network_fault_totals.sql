SELECT
    ['interfaz', 'cabecera', 'tecnologia'][1 + grouping(cabecera) + grouping(interfaz)] AS nivel,
    tecnologia,
    cabecera,
    interfaz,
    count(*) AS n_fallas,
    sum(clientes_afectados)::BIGINT AS clientes_afectados_total,
    round(1000 * count(*) FILTER (restablecio_autonomo) / count(*)) / 1000
        AS pct_autorrestablecimiento
FROM (SELECT * REPLACE (nullif(interfaz, '') AS interfaz) FROM {{valid_tickets}})
GROUP BY tecnologia, ROLLUP (cabecera, interfaz)

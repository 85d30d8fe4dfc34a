SELECT
    variable,
    valor,
    count(*) AS n,
    avg(if(rama = 1, 100, 0)) AS pct_despachar,
    avg(if(rama = 2, 100, 0)) AS pct_esperar,
    avg(if(rama = 3, 100, 0)) AS pct_urgente
FROM {{text_cells}}
WHERE variable NOT IN ('impacto', 'urgencia', 'fuente_monitoreo') AND valor IS NOT NULL
GROUP BY ALL

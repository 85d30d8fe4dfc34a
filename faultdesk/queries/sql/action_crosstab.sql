SELECT
    variable,
    valor,
    count(*) FILTER (rama = 1) AS despachar,
    count(*) FILTER (rama = 2) AS esperar,
    count(*) FILTER (rama = 3) AS urgente
FROM {{text_cells}}
WHERE variable IN ('tecnologia', 'region')
GROUP BY ALL

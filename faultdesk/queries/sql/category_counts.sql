SELECT variable, valor, count(*) AS cantidad
FROM {{text_cells}}
WHERE variable IN ('region', 'tecnologia', 'impacto', 'urgencia', 'fuente_monitoreo')
GROUP BY ALL

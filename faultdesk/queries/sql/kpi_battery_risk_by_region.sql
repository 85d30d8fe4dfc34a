SELECT
    region,
    count(*) AS n_tickets,
    count(*) FILTER (flag_en_bateria) AS n_en_bateria,
    round(10 * sum(nodos_sector_en_bateria) / count(nodos_sector_en_bateria)) / 10
        AS prom_nodos_en_bateria,
    sum(if(flag_en_bateria, clientes_afectados, 0))::BIGINT AS clientes_en_riesgo_bateria
FROM {{gold_decisions}}
GROUP BY region

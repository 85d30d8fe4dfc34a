WITH gold AS {{gold_decisions}}
SELECT
    region,
    sum(clientes_afectados)::BIGINT AS clientes_afectados_total,
    round(clientes_afectados_total / count(clientes_afectados)) AS clientes_afectados_promedio,
    max(clientes_afectados) AS clientes_afectados_max,
    count(*) AS n_tickets,
    round(10000 * clientes_afectados_total / (SELECT nullif(sum(clientes_afectados), 0) FROM gold))
        / 100 AS pct_del_total
FROM gold
GROUP BY region

SELECT region, accion_recomendada, count(*) AS cantidad,
    round(10000 * cantidad / size) / 100 AS pct_dentro_region
FROM (SELECT *, count(*) OVER (PARTITION BY region) AS size FROM {{gold_decisions}})
GROUP BY region, accion_recomendada, size

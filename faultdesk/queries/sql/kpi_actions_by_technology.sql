SELECT
    tecnologia, accion_recomendada, count(*) AS cantidad,
    round(10000 * cantidad / size) / 100 AS pct_dentro_tecnologia
FROM (SELECT *, count(*) OVER (PARTITION BY tecnologia) AS size FROM {{gold_decisions}})
GROUP BY tecnologia, accion_recomendada, size

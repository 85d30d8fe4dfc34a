WITH gold AS {{gold_decisions}}
SELECT
    accion_recomendada,
    count(*) AS cantidad,
    round(10000 * cantidad / (SELECT count(*) FROM gold)) / 100 AS porcentaje
FROM gold
GROUP BY accion_recomendada

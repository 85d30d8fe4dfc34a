SELECT
    region,
    round(sum(round(10000 * pct_autorrestablecimiento_sector)) / count(*)) / 100
        AS pct_autorres_promedio,
    count(*) AS total_tickets,
    count(*) FILTER (accion_recomendada = 'ESPERAR_AUTORRESTABLECIMIENTO') AS tickets_esperados
FROM {{gold_decisions}}
GROUP BY region

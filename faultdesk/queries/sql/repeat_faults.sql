WITH outages AS (
    SELECT
        cabecera, interfaz, hora_caida,
        lag(max(hora_restablecimiento)) OVER (PARTITION BY cabecera, interfaz ORDER BY hora_caida)
            AS previous_end,
        hora_caida BETWEEN previous_end AND previous_end + INTERVAL 7 DAYS AS relapse
    FROM {{valid_tickets}}
    WHERE cabecera != '' AND interfaz != ''
    GROUP BY cabecera, interfaz, hora_caida
)
SELECT
    cabecera, interfaz, count(*) AS n_caidas,
    count(*) FILTER (relapse) AS n_reincidencias,
    max(hora_caida) FILTER (relapse) AS ultima_reincidencia
FROM outages
GROUP BY ALL
HAVING n_reincidencias > 0

-- Ratios are rounded half up in whole numbers: (2a + b) // 2b.
SELECT
    region,
    strftime(hora_caida, '%Y-%m') AS mes,
    accion AS accion_recomendada,
    count(*) AS n_tickets,
    count(*) FILTER (followed) AS n_seguidas,
    count(*) FILTER (overruled) AS n_no_seguidas,
    n_tickets - n_seguidas - n_no_seguidas AS n_sin_decision,
    (20001 * n_seguidas + n_no_seguidas) // nullif(2 * (n_seguidas + n_no_seguidas), 0) / 100
        AS pct_adopcion,
    (20 * sum(tiempo_resolucion_min) FILTER (followed) + n_seguidas) // (2 * n_seguidas) / 10
        AS tiempo_prom_seguidas_min,
    (20 * sum(tiempo_resolucion_min) FILTER (overruled) + n_no_seguidas) // (2 * n_no_seguidas) / 10
        AS tiempo_prom_no_seguidas_min
FROM (
    SELECT
        * EXCLUDE (accion_recomendada),
        accion_recomendada = accion AS followed,
        accion_recomendada != accion AND accion_recomendada IN (
            'DESPACHAR_CUADRILLA', 'ESPERAR_AUTORRESTABLECIMIENTO', 'TECNICO_URGENTE') AS overruled
    FROM {{valid_tickets}}
)
GROUP BY 1, 2, 3

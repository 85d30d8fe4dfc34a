WITH rules AS (
    FROM (VALUES (2000), (3000), (5000), (10000)) AS limits (umbral_clientes),
        (VALUES ('alto'), ('critico')) AS levels (severidad_minima)
),
verdicts AS (
    SELECT *, (
        nodo_vip OR clientes_afectados > umbral_clientes OR impacto = 'Critico'
            OR urgencia = 'Critica'
        OR severidad_minima = 'alto' AND (impacto = 'Alto' OR urgencia = 'Alta')
    ) IS TRUE AS alerts
    FROM rules LEFT JOIN {{valid_tickets}} ON true
)
SELECT
    umbral_clientes,
    severidad_minima,
    count(*) FILTER (alerts) AS n_alertas,
    round(10000 * n_alertas / nullif(count(ticket), 0)) / 100 AS pct_tickets,
    count(*) FILTER (falla_simultanea_nodo_arpon AND NOT alerts) AS n_urgentes_sin_alerta
FROM verdicts
GROUP BY umbral_clientes, severidad_minima

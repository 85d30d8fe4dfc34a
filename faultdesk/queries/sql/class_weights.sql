SELECT
    ticket,
    accion AS accion_recomendada,
    count(*) OVER () / count(DISTINCT accion) OVER () / count(*) OVER (PARTITION BY accion) AS peso
FROM {{valid_tickets}}

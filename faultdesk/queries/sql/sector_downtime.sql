WITH marked AS (
    SELECT *, (max(hora_restablecimiento) OVER (
        PARTITION BY cable_padre ORDER BY hora_caida
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) >= hora_caida) IS NOT TRUE AS opens
    FROM {{valid_tickets}}
    WHERE cable_padre != ''
)
SELECT
    cable_padre,
    min(hora_caida) AS inicio,
    max(hora_restablecimiento) AS fin,
    date_sub('minute', inicio, fin) AS minutos,
    count(DISTINCT ticket) AS n_tickets,
    max(clientes_afectados) AS clientes_max
FROM (SELECT *, count_if(opens) OVER (PARTITION BY cable_padre ORDER BY hora_caida) AS period
    FROM marked)
GROUP BY cable_padre, period

SELECT
    cable_padre,
    count(*)::INTEGER AS n_fallas_sector,
    count(*) FILTER (restablecio_autonomo) AS n_autorrestablecidas,
    round(1000 * n_autorrestablecidas / count(*)) / 1000 AS pct_autorrestablecimiento_sector,
    max(hora_caida) AS ultima_caida
FROM {{valid_tickets}}
GROUP BY cable_padre

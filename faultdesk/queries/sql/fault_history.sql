WITH silver AS MATERIALIZED {{valid_tickets}}
SELECT
    t.ticket,
    t.hora_caida,
    if(t.cabecera != '' AND t.interfaz != '', element.n, NULL) AS n_fallas_elemento,
    round(1000 * element.restored / nullif(element.n, 0)) / 1000
        AS pct_autorrestablecimiento_elemento,
    if(t.cable_padre != '', sector.n, NULL) AS n_fallas_sector_previas,
    round(1000 * sector.restored / nullif(sector.n, 0)) / 1000
        AS pct_autorrestablecimiento_sector_previo
FROM
    silver t,
    LATERAL (
        SELECT count(*) AS n, count(*) FILTER (p.restablecio_autonomo) AS restored
        FROM silver p
        WHERE p.cabecera = t.cabecera AND p.interfaz = t.interfaz AND p.interfaz != ''
            AND p.hora_restablecimiento < t.hora_caida
    ) element,
    LATERAL (
        SELECT count(*) AS n, count(*) FILTER (p.restablecio_autonomo) AS restored
        FROM silver p
        WHERE p.cable_padre = t.cable_padre AND p.cable_padre != ''
            AND p.hora_restablecimiento < t.hora_caida
    ) sector

WITH silver AS MATERIALIZED {{valid_tickets}}
SELECT
    t.ticket,
    t.cable_padre,
    t.hora_caida,
    t.accion AS accion_recomendada,
    t.requiere_regla AS requiere_notificacion,
    if(t.requiere_regla, t.prioridad, NULL) AS prioridad,
    history.*
FROM
    {{assessed_tickets}} t,
    LATERAL (
        SELECT
            count(*) AS n_fallas_previas,
            count(*) FILTER (p.restablecio_autonomo) AS n_autorrestablecidas,
            first(p.solucion_aplicada ORDER BY p.hora_restablecimiento DESC, p.solucion_aplicada)
                FILTER (p.solucion_aplicada != '') AS ultima_solucion
        FROM silver p
        WHERE p.cable_padre = t.cable_padre AND p.cable_padre != ''
            AND p.hora_restablecimiento < t.hora_caida
    ) history
WHERE t.motivos = 'tiempos_incoherentes' AND t.hora_caida IS NOT NULL
    AND t.hora_restablecimiento IS NULL

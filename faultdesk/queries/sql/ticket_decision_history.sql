WITH changes AS (
    SELECT DISTINCT ON (cambio_id) * FROM ticket_changes WHERE ticket IS NOT NULL
), decided AS (
    SELECT
        ticket,
        cambio_id,
        ts_cambio,
        CASE
            WHEN operacion = 'D' THEN 'borrado'
            WHEN motivos = '' THEN 'cerrado'
            WHEN motivos = 'tiempos_incoherentes' AND hora_caida IS NOT NULL
                AND hora_restablecimiento IS NULL THEN 'abierto'
            ELSE 'invalido'
        END AS estado,
        if(estado IN ('abierto', 'cerrado'), accion, NULL) AS advice,
        if(estado IN ('abierto', 'cerrado') AND requiere_regla, prioridad, NULL) AS urgency
    FROM (WITH tickets_noc AS (FROM changes) SELECT * FROM {{assessed_tickets}})
), compared AS (
    SELECT
        *,
        (estado, advice, urgency) IS DISTINCT FROM
            lag((estado, advice, urgency)) OVER (PARTITION BY ticket ORDER BY cambio_id) AS differs
    FROM decided
), numbered AS (
    SELECT *, (count_if(differs) OVER (PARTITION BY ticket ORDER BY cambio_id))::INTEGER AS version
    FROM compared
)
SELECT
    ticket,
    version,
    estado,
    advice AS accion_recomendada,
    urgency AS prioridad,
    min(cambio_id) AS cambio_id,
    count(*) AS n_cambios,
    arg_min(ts_cambio, numbered.cambio_id) AS valido_desde,
    lead(valido_desde) OVER (PARTITION BY ticket ORDER BY version) AS valido_hasta
FROM numbered
GROUP BY 1, 2, 3, 4, 5

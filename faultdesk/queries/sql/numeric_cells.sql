-- One row per gold row and number or flag; the value is null where it is unusable.
SELECT fila, ticket, accion_recomendada, variable, if(isfinite(x), x, NULL) AS x
FROM (
    SELECT
        row_number() OVER () AS fila, ticket, accion_recomendada,
        COLUMNS(* EXCLUDE (
            ticket, region, ciudad, tecnologia, impacto, urgencia, fuente_monitoreo, cable_padre,
            forma_resolucion, accion_recomendada
        ))::DOUBLE
    FROM {{gold_decisions}}
) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (fila, ticket, accion_recomendada))))

WITH current AS (
    SELECT DISTINCT ON (ticket) ticket, prediccion, score,
        prediccion = acciones[2] AND score < 0.8 AS revisar
    FROM {{pilot_predictions}}
    ORDER BY ts DESC, puntaje_id DESC
)
SELECT
    ticket,
    prediccion AS accion_modelo,
    score,
    if(revisar, 'DESPACHAR_CUADRILLA', prediccion) AS accion_final,
    revisar,
    accion AS accion_recomendada,
    ['SIN_CAUSA_EXTERNA', 'CORTE_ELECTRICO', 'FALLA_SIMULTANEA'][rama] AS regla
FROM {{valid_tickets}} JOIN current USING (ticket)

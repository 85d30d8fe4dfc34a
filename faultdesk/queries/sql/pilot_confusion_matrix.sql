SELECT
    version_modelo,
    accion_real,
    count(*) FILTER (decision_analista = accion_real AND prediccion = acciones[1])
        AS pred_despachar,
    count(*) FILTER (decision_analista = accion_real AND prediccion = acciones[2]) AS pred_esperar,
    count(*) FILTER (decision_analista = accion_real AND prediccion = acciones[3]) AS pred_urgente
FROM (SELECT *, unnest(acciones) AS accion_real FROM {{pilot_predictions}} WHERE juzgado)
GROUP BY version_modelo, accion_real

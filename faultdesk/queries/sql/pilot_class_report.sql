WITH classes AS (
    SELECT
        version_modelo,
        clase,
        coalesce(avg((decision_analista = clase)::INTEGER) FILTER (prediccion = clase), 0)
            AS "precision",
        coalesce(avg((prediccion = clase)::INTEGER) FILTER (decision_analista = clase), 0)
            AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (decision_analista = clase) AS soporte
    FROM (SELECT *, unnest(acciones) AS clase FROM {{pilot_predictions}} WHERE juzgado)
    WHERE clase IN (decision_analista, prediccion)
    GROUP BY version_modelo, clase
)
FROM classes
UNION ALL
SELECT version_modelo, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(soporte)::BIGINT
FROM classes GROUP BY version_modelo
UNION ALL
SELECT
    version_modelo, 'weighted avg', weighted_avg("precision", soporte),
        weighted_avg(recall, soporte),
    weighted_avg(f1, soporte), sum(soporte)::BIGINT
FROM classes GROUP BY version_modelo

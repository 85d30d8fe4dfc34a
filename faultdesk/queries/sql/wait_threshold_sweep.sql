WITH decided AS (
    SELECT *, if(prediccion = acciones[2] AND p_esperar < umbral_pct / 100, acciones[1], prediccion)
        AS final
    FROM (SELECT *, unnest(range(35, 100, 5))::INTEGER AS umbral_pct FROM {{pilot_predictions}}
        WHERE juzgado)
),
swept AS (
    SELECT
        version_modelo,
        umbral_pct,
        count(*) FILTER (final = acciones[2]) AS n_esperas,
        count(*) FILTER (final = acciones[2] AND decision_analista != final) AS n_falsas_esperas,
        coalesce(avg((final = acciones[1])::INTEGER) FILTER (decision_analista = acciones[1]), 0)
            AS recall_despachar
    FROM decided
    GROUP BY ALL
)
SELECT *, recall_despachar >= 0.95 AND NOT EXISTS (
    FROM swept lower
    WHERE lower.version_modelo = s.version_modelo AND lower.umbral_pct < s.umbral_pct
        AND lower.recall_despachar >= 0.95
) AS elegido
FROM swept s

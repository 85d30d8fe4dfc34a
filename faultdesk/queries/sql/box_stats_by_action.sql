WITH cells AS (
    FROM {{numeric_cells}}
    WHERE x IS NOT NULL AND variable IN ('clientes_afectados', 'tiempo_resolucion_min')
),
boxes AS (
    SELECT
        variable, accion_recomendada, count(*) AS n,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3
    FROM cells
    GROUP BY ALL
)
SELECT
    variable, accion_recomendada, n, q1, mediana, q3,
    min(x) FILTER (inside) AS bigote_inferior,
    max(x) FILTER (inside) AS bigote_superior,
    count(*) FILTER (NOT inside) AS n_atipicos
FROM (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN cells USING (variable, accion_recomendada)
)
GROUP BY ALL

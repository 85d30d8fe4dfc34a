WITH per_column AS (
    UNPIVOT (SELECT 'bronze' AS capa, count(*) AS n_filas, count(COLUMNS(*)) FROM tickets_noc)
    ON COLUMNS(* EXCLUDE (capa, n_filas)) INTO NAME columna VALUE filled
),
per_gold_column AS (
    UNPIVOT (SELECT 'gold' AS capa, count(*) AS n_filas, count(COLUMNS(*)) FROM {{gold_decisions}})
    ON COLUMNS(* EXCLUDE (capa, n_filas)) INTO NAME columna VALUE filled
)
SELECT capa, coalesce(columna, '_total') AS columna, sum(n_filas - filled)::BIGINT AS n_nulos,
    n_filas
FROM (FROM per_column UNION ALL FROM per_gold_column)
GROUP BY capa, n_filas, ROLLUP (columna)

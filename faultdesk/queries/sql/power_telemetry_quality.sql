WITH marked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY nodo_id, cable_padre, ts, fuente_voltaje, fuente_amperaje ORDER BY recibido
        ) > 1 AS is_copy,
        (isfinite(fuente_voltaje) AND fuente_voltaje >= 0
            AND isfinite(fuente_amperaje) AND fuente_amperaje >= 0) IS TRUE AS is_valid
    FROM power_readings
), classified AS (
    SELECT
        *,
        CASE
            WHEN is_copy THEN 'copia'
            WHEN NOT is_valid THEN 'invalida'
            WHEN count(*) FILTER (is_valid AND NOT is_copy) OVER (PARTITION BY nodo_id, ts) > 1
                THEN 'conflicto'
            ELSE 'limpia'
        END AS clase
    FROM marked
)
SELECT
    cable_padre,
    strftime(ts, '%Y-%m') AS mes,
    count(*) AS n_filas,
    count(*) FILTER (clase = 'copia') AS n_copias,
    count(*) FILTER (clase = 'invalida') AS n_invalidas,
    count(*) FILTER (clase = 'conflicto') AS n_conflictos,
    count(*) FILTER (clase = 'limpia') AS n_limpias,
    count(*) FILTER (clase = 'limpia' AND recibido > ts + INTERVAL 24 HOUR) AS n_tardias,
    count(DISTINCT nodo_id) AS n_nodos,
    n_nodos - count(DISTINCT nodo_id) FILTER (clase = 'limpia') AS n_nodos_sin_dato
FROM classified
GROUP BY 1, 2

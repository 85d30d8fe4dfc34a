SELECT
    (SELECT count(*) FROM {{silver_tickets}}) AS filas_silver,
    35 AS columnas_silver,
    count(*) AS filas_gold,
    27 AS columnas_gold,
    (SELECT n_nulos FROM {{null_counts}} WHERE capa = 'gold' AND columna = '_total') AS total_nulos,
    count(*) - count(DISTINCT ticket) AS tickets_duplicados,
    (SELECT round(10 * max(cantidad) / min(cantidad)) / 10 FROM {{kpi_action_distribution}})
        AS ratio_desbalance,
    avg((accion_recomendada = 'TECNICO_URGENTE')::INTEGER)
        FILTER (falla_simultanea_nodo_arpon) AS p_urgente,
    avg((accion_recomendada = 'ESPERAR_AUTORRESTABLECIMIENTO')::INTEGER) FILTER (
        flag_en_bateria AND correlacion_grafica_monitoreo AND nodos_sector_en_bateria >= 2
        AND NOT falla_simultanea_nodo_arpon
    ) AS p_esperar
FROM {{gold_decisions}}

SELECT
    cable_padre,
    time_bucket(INTERVAL 15 MINUTES, ts) AS ventana_inicio,
    count(DISTINCT nodo_id) AS nodos_en_bateria,
    min(fuente_voltaje) AS voltaje_min
FROM power_readings
WHERE fuente_voltaje > 0 AND fuente_voltaje < 50 AND cable_padre != ''
    AND recibido <= ts + INTERVAL 24 HOURS
GROUP BY ALL
HAVING nodos_en_bateria >= 2

SELECT
    ticket,
    t.cable_padre,
    hora_caida,
    count(DISTINCT nodo_id) AS nodos_en_bateria,
    nodos_en_bateria >= 2 AS corte_de_sector,
    max(nodos_sector_en_bateria) AS nodos_declarados
FROM {{valid_tickets}} t
LEFT JOIN (FROM power_readings WHERE fuente_voltaje > 0 AND fuente_voltaje < 50) r
    ON r.cable_padre = t.cable_padre AND ts BETWEEN hora_caida - INTERVAL 15 MINUTES AND hora_caida
WHERE tecnologia = 'HFC' AND t.cable_padre != ''
GROUP BY ticket, t.cable_padre, hora_caida

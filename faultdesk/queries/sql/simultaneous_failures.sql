WITH alarms AS (SELECT DISTINCT * FROM monitor_alarms
    WHERE cod_tecnologia IN (1, 2) AND cable_padre != '')
SELECT
    a.alarma_id,
    a.cable_padre,
    ['HFC', 'GPON'][a.cod_tecnologia] AS tecnologia,
    a.inicio,
    count(*) AS n_contrapartes,
    min(b.inicio) AS primera_contraparte
FROM alarms a
JOIN alarms b
    ON b.cable_padre = a.cable_padre AND b.cod_tecnologia != a.cod_tecnologia
    AND b.inicio BETWEEN a.inicio - INTERVAL 5 MINUTES AND a.inicio + INTERVAL 5 MINUTES
GROUP BY ALL

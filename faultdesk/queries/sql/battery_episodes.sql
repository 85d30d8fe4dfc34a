WITH readings AS (
    SELECT nodo_id, ts, min(fuente_voltaje) AS volts
    FROM power_readings
    WHERE fuente_voltaje > 0 AND NOT isnan(fuente_voltaje)
    GROUP BY ALL
),
marked AS (
    SELECT
        *,
        (lag(volts) OVER node < 50 AND lag(ts) OVER node >= ts - INTERVAL 15 MINUTES) IS NOT TRUE
            AS opens,
        if(lead(volts) OVER node >= 50 AND lead(ts) OVER node <= ts + INTERVAL 15 MINUTES,
            lead(ts) OVER node, NULL) AS back
    FROM readings
    WINDOW node AS (PARTITION BY nodo_id ORDER BY ts)
)
SELECT
    nodo_id, min(ts) AS inicio, max(ts) AS fin, count(*) AS n_lecturas, min(volts) AS voltaje_min,
    max(back) AS vuelta_red
FROM (SELECT *, count_if(opens) OVER (PARTITION BY nodo_id ORDER BY ts) AS episode FROM marked
    WHERE volts < 50)
GROUP BY nodo_id, episode

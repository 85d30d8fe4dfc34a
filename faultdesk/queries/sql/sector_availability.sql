WITH parts AS (
    SELECT
        cable_padre,
        month,
        epoch_us(least(fin, month + INTERVAL 1 MONTH)) - epoch_us(greatest(inicio, month)) AS micros
    FROM
        {{sector_downtime}},
        generate_series(date_trunc('month', inicio), fin, INTERVAL 1 MONTH) AS months (month)
)
SELECT
    cable_padre,
    strftime(month, '%Y-%m') AS mes,
    count(*) AS n_periodos,
    (sum(micros) // 60000000)::BIGINT AS minutos_caido,
    round(100000 - 100000 * (sum(micros) // 1000000) / (86400 * day(last_day(month)))) / 1000
        AS pct_disponibilidad
FROM parts
WHERE micros > 0
GROUP BY cable_padre, month

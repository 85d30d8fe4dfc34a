WITH jobs AS (
    SELECT region, min(hora_caida) AS since, max(hora_restablecimiento) AS until
    FROM {{valid_tickets}}
    WHERE rama != 2
    GROUP BY region, ticket
),
moments AS (
    SELECT region, since AS moment FROM jobs
    UNION
    SELECT region, unnest(generate_series(since::DATE, until::DATE, INTERVAL 1 DAY)) FROM jobs
)
SELECT m.region, moment::DATE AS dia, count(*) AS pico, moment AS momento_pico
FROM moments m
JOIN jobs j ON j.region IS NOT DISTINCT FROM m.region AND since <= moment AND moment < until
GROUP BY m.region, moment
QUALIFY row_number() OVER (PARTITION BY m.region, dia ORDER BY pico DESC, moment) = 1

WITH attempts AS (
    SELECT DISTINCT *, status_envio IN ('enviado', 'simulado') AS delivered
    FROM send_audit
    WHERE ticket IS NOT NULL
)
SELECT
    ticket,
    count(*) AS n_intentos,
    count(*) FILTER (delivered) AS n_envios,
    count(*) FILTER (status_envio = 'error') AS n_errores,
    min(try_strptime(ts_envio_utc, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']))
        FILTER (delivered) AS primer_envio,
    ['pendiente', 'entregado', 'doble'][1 + least(n_envios, 2)] AS estado
FROM attempts
GROUP BY ticket

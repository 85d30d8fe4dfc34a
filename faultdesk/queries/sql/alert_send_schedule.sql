SELECT
    *,
    row_number() OVER (ORDER BY prioridad, clientes_afectados DESC NULLS LAST, ticket) AS posicion,
    (posicion - 1) // 20 AS segundo
FROM (
    SELECT DISTINCT ON (ticket) ticket, grupo_whatsapp, prioridad, clientes_afectados
    FROM {{unsent_alerts}}
    ORDER BY prioridad, clientes_afectados DESC NULLS LAST, grupo_whatsapp NULLS LAST
)

WITH tickets AS (
    SELECT DISTINCT ON (ticket) *
    FROM {{valid_tickets}}
    WHERE cabecera != '' AND interfaz != ''
    ORDER BY
        hora_restablecimiento DESC, hora_caida DESC, cabecera DESC, interfaz DESC,
        solucion_aplicada DESC NULLS LAST
)
SELECT
    t.ticket,
    (row_number() OVER latest_first)::INTEGER AS orden,
    cabecera,
    interfaz,
    p.ticket AS ticket_previo,
    p.hora_restablecimiento AS cierre_previo,
    p.solucion_aplicada AS solucion_previa
FROM tickets t JOIN tickets p USING (cabecera, interfaz)
WHERE p.hora_restablecimiento < t.hora_caida AND p.solucion_aplicada != ''
WINDOW latest_first AS (PARTITION BY t.ticket ORDER BY p.hora_restablecimiento DESC, p.ticket)
QUALIFY orden <= 3

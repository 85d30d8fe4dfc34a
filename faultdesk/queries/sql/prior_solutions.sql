WITH tickets AS (
    SELECT DISTINCT ON (ticket) *
    FROM {{valid_tickets}}
    WHERE cable_padre != ''
    ORDER BY hora_restablecimiento DESC, hora_caida DESC, cable_padre DESC,
        solucion_aplicada DESC NULLS LAST
)
SELECT
    t.ticket,
    (row_number() OVER (PARTITION BY t.ticket
        ORDER BY p.hora_restablecimiento DESC, p.ticket))::INTEGER AS orden,
    t.cable_padre,
    p.ticket AS ticket_previo,
    p.hora_restablecimiento AS cierre_previo,
    p.solucion_aplicada AS solucion_previa
FROM tickets t
JOIN tickets p ON p.cable_padre = t.cable_padre AND p.hora_restablecimiento < t.hora_caida
WHERE p.solucion_aplicada != ''
QUALIFY orden <= 3

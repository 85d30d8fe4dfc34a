WITH usage AS (
    SELECT
        tecnologia,
        lower(trim(descripcion, ' ')) AS sintoma,
        flag_en_bateria,
        rama = 3 AS simultanea,
        solucion_aplicada,
        count(DISTINCT ticket) AS n_tickets,
        max(hora_restablecimiento) AS ultimo_uso
    FROM {{valid_tickets}}
    WHERE sintoma != '' AND solucion_aplicada != ''
    GROUP BY ALL
)
SELECT
    tecnologia, sintoma, flag_en_bateria, simultanea AS falla_simultanea_nodo_arpon,
    (row_number() OVER (
        PARTITION BY tecnologia, sintoma, flag_en_bateria, simultanea
            ORDER BY n_tickets DESC, solucion_aplicada
    ))::INTEGER AS orden,
    solucion_aplicada, n_tickets, ultimo_uso
FROM usage
QUALIFY orden <= 3

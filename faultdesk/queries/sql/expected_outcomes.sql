SELECT ticket, expected AS forma_resolucion, rama = 2 AS restablecio_autonomo,
    recorded AS forma_registrada,
    expected = recorded AS coincide
FROM (
    SELECT ticket, rama, forma_resolucion AS recorded,
        ['CUADRILLA', 'AUTORRESTABLECIMIENTO', 'TECNICO_URGENTE'][rama] AS expected
    FROM {{valid_tickets}}
)

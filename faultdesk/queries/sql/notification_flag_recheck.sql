SELECT
    ticket,
    requiere_notificacion,
    requiere_regla,
    ['sobra', 'coincide', 'falta'][2 + requiere_regla::INTEGER
        - (requiere_notificacion IS TRUE)::INTEGER] AS estado
FROM {{valid_tickets}}

-- One row per gold row and category or flag, with the value as text.
SELECT *
FROM (
    SELECT rama, COLUMNS([
        'region', 'tecnologia', 'impacto', 'urgencia', 'fuente_monitoreo',
        'falla_simultanea_nodo_arpon', 'flag_en_bateria', 'correlacion_grafica_monitoreo'
    ])::VARCHAR
    FROM {{valid_tickets}}
) UNPIVOT INCLUDE NULLS (valor FOR variable IN (COLUMNS(* EXCLUDE (rama))))

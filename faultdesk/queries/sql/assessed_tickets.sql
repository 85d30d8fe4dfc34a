-- Every ticket with its derived signals, its place in the network and the rule's verdicts.
WITH signals AS (
    SELECT
        * REPLACE (
            array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN split(impacto, ' ')], ' ')
                AS impacto,
            array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN split(urgencia, ' ')], ' ')
                AS urgencia,
            (tecnologia = 'HFC' AND fuente_voltaje > 0 AND fuente_voltaje < 50) IS TRUE
                AS flag_en_bateria,
            (date_diff('second', hora_caida, hora_restablecimiento) // 60)::INTEGER
                AS tiempo_resolucion_min
        ),
        cantidad_nodos + cantidad_arpones AS elementos_afectados,
        nullif(if(tecnologia = 'HFC', cmts, olt), '') AS cabecera
    FROM {{checked_tickets}}
)
SELECT
    *,
    CASE
        WHEN falla_simultanea_nodo_arpon THEN 3
        WHEN flag_en_bateria AND nodos_sector_en_bateria >= 2 AND correlacion_grafica_monitoreo
            THEN 2
        ELSE 1
    END AS rama,
    ['DESPACHAR_CUADRILLA', 'ESPERAR_AUTORRESTABLECIMIENTO', 'TECNICO_URGENTE'][rama] AS accion,
    (nodo_vip OR clientes_afectados > 2000 OR impacto IN ('Alto', 'Critico')
        OR urgencia IN ('Alta', 'Critica')) IS TRUE AS requiere_regla,
    CASE
        WHEN rama = 3 OR impacto = 'Critico' OR urgencia = 'Critica' THEN 'P1'
        WHEN impacto = 'Alto' OR urgencia = 'Alta' OR nodo_vip THEN 'P2'
        ELSE 'P3'
    END AS prioridad
FROM signals

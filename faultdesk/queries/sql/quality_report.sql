SELECT regla, n_fallas, n_filas
FROM (
    UNPIVOT (
        SELECT
            count(*) AS n_filas,
            count(*) FILTER (motivos LIKE '%ticket_nulo%') AS ticket_nulo,
            count(*) FILTER (motivos LIKE '%tecnologia_invalida%') AS tecnologia_invalida,
            count(*) FILTER (motivos LIKE '%tiempos_incoherentes%') AS tiempos_incoherentes,
            count(*) FILTER (motivos LIKE '%voltaje_invalido%') AS voltaje_invalido,
            count(*) FILTER (motivos LIKE '%amperaje_invalido%') AS amperaje_invalido,
            count(*) FILTER (motivos != '') AS rechazada,
            count(*) FILTER (tecnologia = 'HFC'
                AND (olt != '' OR cantidad_arpones > 0 OR fuente_monitoreo = 'ZABBIX'))
                    AS hfc_inconsistente,
            count(*) FILTER (tecnologia = 'GPON'
                AND (cmts != '' OR cantidad_nodos > 0 OR fuente_monitoreo = 'CACTI'))
                    AS gpon_inconsistente,
            count(*) FILTER (flag_en_bateria
                != ((tecnologia = 'HFC' AND fuente_voltaje > 0 AND fuente_voltaje < 50) IS TRUE))
                    AS bateria_discrepante
        FROM {{checked_tickets}}
    ) ON COLUMNS(* EXCLUDE (n_filas)) INTO NAME regla VALUE n_fallas
)

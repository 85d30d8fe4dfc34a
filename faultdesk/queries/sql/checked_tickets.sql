SELECT *, concat_ws(',',
    CASE WHEN ticket IS NULL THEN 'ticket_nulo' END,
    CASE WHEN tecnologia IS NULL
        OR tecnologia NOT IN ('HFC', 'GPON') THEN 'tecnologia_invalida' END,
    CASE WHEN (hora_restablecimiento < hora_caida) IS NOT FALSE THEN 'tiempos_incoherentes' END,
    CASE WHEN (fuente_voltaje < 0) IS NOT FALSE THEN 'voltaje_invalido' END,
    CASE WHEN (fuente_amperaje < 0) IS NOT FALSE THEN 'amperaje_invalido' END
) AS motivos
FROM tickets_noc

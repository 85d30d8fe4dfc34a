SELECT ticket, flatten([
    [if(region = v, 1, 0) FOR v IN known_region],
    [if(tecnologia = v, 1, 0) FOR v IN known_tecnologia],
    [if(impacto = v, 1, 0) FOR v IN known_impacto],
    [if(urgencia = v, 1, 0) FOR v IN known_urgencia],
    [if(fuente_monitoreo = v, 1, 0) FOR v IN known_fuente_monitoreo]
]) AS indicadores
FROM {{assessed_tickets}}, {{learned_categories}}

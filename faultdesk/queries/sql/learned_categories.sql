SELECT list_sort(list_distinct(list(COLUMNS(*)))) AS "known_\0"
FROM (SELECT region, tecnologia, impacto, urgencia, fuente_monitoreo FROM {{valid_tickets}})

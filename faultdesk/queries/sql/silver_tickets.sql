SELECT
    ticket, region, departamento, ciudad, territorialidad, tecnologia, cantidad_nodos,
    cantidad_arpones, elementos_afectados, cmts, olt, interfaz, cable_padre, cable_hijo, nodo_vip,
    impacto, urgencia, clientes_afectados, existe_en_cacti, fuente_monitoreo, fuente_voltaje,
    fuente_amperaje, flag_en_bateria, nodos_sector_en_bateria, correlacion_grafica_monitoreo,
    delta_correlacion_min, falla_simultanea_nodo_arpon, restablecio_autonomo, forma_resolucion,
    solucion_aplicada, hora_caida, hora_restablecimiento, tiempo_resolucion_min,
    requiere_notificacion, grupo_whatsapp
FROM {{valid_tickets}}

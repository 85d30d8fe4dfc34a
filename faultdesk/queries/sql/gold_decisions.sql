SELECT
    ticket, region, ciudad, tecnologia, elementos_afectados, cantidad_nodos, cantidad_arpones,
    nodo_vip, impacto, urgencia, clientes_afectados, existe_en_cacti, fuente_monitoreo,
    fuente_voltaje, fuente_amperaje, flag_en_bateria, nodos_sector_en_bateria,
    correlacion_grafica_monitoreo, delta_correlacion_min, falla_simultanea_nodo_arpon,
    tiempo_resolucion_min, requiere_notificacion, t.cable_padre, pct_autorrestablecimiento_sector,
    n_fallas_sector, forma_resolucion, accion AS accion_recomendada
FROM {{valid_tickets}} t
JOIN {{stream_sector_stats}} s ON t.cable_padre IS NOT DISTINCT FROM s.cable_padre

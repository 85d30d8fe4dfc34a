SELECT
    variable,
    count(x) AS n,
    count(*) FILTER (x = 1) AS n_verdadero,
    round(10000 * n_verdadero / nullif(n, 0)) / 100 AS porcentaje
FROM (
    SELECT unnest([
        'nodo_vip', 'existe_en_cacti', 'flag_en_bateria', 'correlacion_grafica_monitoreo',
        'falla_simultanea_nodo_arpon', 'requiere_notificacion'
    ]) AS variable
)
LEFT JOIN {{numeric_cells}} USING (variable)
GROUP BY variable

SELECT
    version_modelo,
    max(soporte) AS n,
    coalesce(max(recall) FILTER (clase = 'DESPACHAR_CUADRILLA'), 0) AS recall_despachar,
    max(recall) FILTER (clase = 'weighted avg') AS accuracy,
    max(f1) FILTER (clase = 'macro avg') AS f1_macro
FROM {{pilot_class_report}}
GROUP BY version_modelo

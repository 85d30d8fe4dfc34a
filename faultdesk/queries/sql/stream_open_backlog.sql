SELECT
    ticket,
    min(b.hora_caida) AS hora_caida,
    max(b.clientes_afectados) AS clientes_afectados,
    max(cambio_id) AS cambio_id
FROM {{bronze_merge_changes}} b
LEFT JOIN {{latest_changes}} USING (ticket)
WHERE ticket IS NOT NULL
GROUP BY ticket
HAVING bool_and(b.hora_restablecimiento IS NULL)

WITH cells AS (
    UNPIVOT ticket_export
    ON COLUMNS(* EXCLUDE (fila_id, archivo, ticket)) INTO NAME columna VALUE valor
),
kinds AS (
    SELECT column_name AS columna, replace(lower(column_type), 'integer', 'int') AS tipo
    FROM (DESCRIBE tickets_noc)
    WHERE column_type != 'VARCHAR'
)
SELECT fila_id, columna, archivo, ticket, tipo, valor
FROM (SELECT *, trim(valor, ' ') AS text FROM cells JOIN kinds USING (columna))
WHERE text != '' AND NOT CASE tipo
    WHEN 'int' THEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(
        text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
    WHEN 'boolean' THEN lower(text) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
    ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?')
        AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL
END

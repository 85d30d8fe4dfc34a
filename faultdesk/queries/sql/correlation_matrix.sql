WITH cells AS MATERIALIZED {{numeric_cells}},
variables AS (
    SELECT column_name AS variable
    FROM (DESCRIBE SELECT * FROM {{gold_decisions}})
    WHERE column_type != 'VARCHAR'
),
observed AS (
    SELECT
        a.variable AS variable_a,
        b.variable AS variable_b,
        count(a.x + b.x) AS n,
        nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (fila)
    GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(n, 0) AS n, r
FROM (SELECT a.variable AS variable_a, b.variable AS variable_b FROM variables a, variables b)
LEFT JOIN observed USING (variable_a, variable_b)

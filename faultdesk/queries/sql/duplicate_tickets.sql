SELECT ticket, sum(n)::BIGINT AS n_filas, n_filas - 1 AS n_sobrantes, count(*) AS n_versiones
FROM (SELECT *, count(*) AS n FROM tickets_noc GROUP BY ALL)
GROUP BY ticket
HAVING n_filas > 1

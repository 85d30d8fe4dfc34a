WITH tickets_noc AS {{bronze_ingest_csv}}
SELECT 'bronze' AS capa, count(*) AS filas FROM tickets_noc
UNION ALL SELECT 'silver', count(*) FROM {{silver_tickets}}
UNION ALL SELECT 'gold', count(*) FROM {{gold_decisions}}

WITH tickets_noc AS {{bronze_ingest_csv}}
SELECT * FROM {{silver_tickets}}

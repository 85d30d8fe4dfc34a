SELECT * FROM {{alert_queue}} a WHERE NOT EXISTS (FROM send_audit s WHERE s.ticket = a.ticket)

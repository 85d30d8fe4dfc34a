SELECT * FROM tickets_noc t WHERE NOT EXISTS (FROM ticket_changes c WHERE c.ticket = t.ticket)
UNION ALL
SELECT * EXCLUDE (cambio_id, operacion, ts_cambio) FROM {{latest_changes}} WHERE operacion != 'D'

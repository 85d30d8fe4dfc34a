SELECT DISTINCT *
FROM ticket_changes c
WHERE cambio_id = (SELECT max(cambio_id) FROM ticket_changes WHERE ticket = c.ticket)

SELECT ticket, tecnologia, hora_caida, hora_restablecimiento, fuente_voltaje, fuente_amperaje,
    motivos
FROM {{checked_tickets}}
WHERE motivos != ''

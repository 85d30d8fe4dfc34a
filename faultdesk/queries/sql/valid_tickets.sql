SELECT * FROM {{assessed_tickets}} WHERE motivos = ''

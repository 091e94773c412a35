SELECT DISTINCT channel_name, person, o AS handle
FROM {{channel_people}} JOIN {{short_triples}} ON s = subject AND p = 'P2002' AND graph = 'kb'

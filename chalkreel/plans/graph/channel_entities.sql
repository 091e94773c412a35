-- Each channel with each of its knowledge-base entities and each of its names, or a null name.
WITH facts AS (FROM {{typed_facts}} WHERE class = 'channel')
SELECT same.s AS channel, same.link AS entity, name.o AS channel_name
FROM facts same LEFT JOIN facts name ON name.s = same.s AND name.p = 'schema#name'
WHERE same.p = 'owl#sameAs' AND starts_with(same.link, 'http://kb.example/entity/')

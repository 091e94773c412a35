WITH kb AS (FROM {{short_triples}} WHERE graph = 'kb')
SELECT DISTINCT channel_name, person, name.english AS university
FROM {{channel_people}}
JOIN kb studied ON studied.s = subject AND studied.p = 'P69'
JOIN kb name ON name.s = studied.link AND name.p = 'rdfs#label' AND name.english IS NOT NULL

WITH facts AS (FROM {{typed_facts}} WHERE class = 'channel'),
texts AS (FROM {{short_triples}} WHERE graph = 'kb' AND english IS NOT NULL)
SELECT DISTINCT same.s AS channel, name.o AS name, same.link AS entity, label.o AS label, description.o AS description
FROM facts same
JOIN texts label ON label.s = same.link AND label.p = 'rdfs#label'
JOIN texts description ON description.s = same.link AND description.p = 'schema#description'
LEFT JOIN facts name ON name.s = same.s AND name.p = 'schema#name'
WHERE same.p = 'owl#sameAs'

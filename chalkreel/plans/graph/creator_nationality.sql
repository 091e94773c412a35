WITH kb AS (FROM {{short_triples}} WHERE graph = 'kb'),
names AS (SELECT s, english FROM kb WHERE p = 'rdfs#label' AND english IS NOT NULL),
nationalities AS (SELECT kb.s, names.english FROM kb JOIN names ON names.s = link WHERE p = 'P27'),
creators AS (SELECT kb.s, link, names.english FROM kb JOIN names ON names.s = link WHERE p IN ('P175', 'P371', 'P170'))
SELECT DISTINCT channel, channel_name,
       coalesce(creators.english, own_name.english) AS person,
       coalesce(theirs.english, own.english) AS nationality
FROM {{channel_entities}}
LEFT JOIN creators ON creators.s = entity
LEFT JOIN names own_name ON own_name.s = entity
LEFT JOIN nationalities theirs ON theirs.s = creators.link
LEFT JOIN nationalities own ON own.s = entity
WHERE channel_name IS NOT NULL

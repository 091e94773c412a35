WITH RECURSIVE same AS (SELECT s, link FROM {{short_triples}} WHERE p = 'owl#sameAs' AND link IS NOT NULL),
links AS (FROM same UNION SELECT link, s FROM same),
reach AS (
    SELECT s AS iri, s AS member FROM links
    UNION
    SELECT iri, link FROM reach JOIN links ON s = member
)
SELECT iri, min(member) AS canonical_iri, count(*) AS n_members,
       count(*) FILTER (member IN (SELECT s FROM {{typed_facts}} WHERE class = 'channel')) AS n_channels
FROM reach
GROUP BY iri

-- Each linked local subject, typed or not, with each continent group that it comes from.
WITH kb AS (FROM {{short_triples}} WHERE graph = 'kb' AND link IS NOT NULL),
citizens AS (SELECT s, link FROM kb WHERE p = 'P27'),
creators AS (SELECT s, link FROM kb WHERE p IN ('P175', 'P371', 'P170')),
own_countries AS (
    FROM citizens
    UNION SELECT s, link FROM kb WHERE p IN ('P17', 'P495', 'P159') AND s NOT IN (SELECT s FROM citizens)
),
countries AS (
    SELECT creators.s AS entity, citizens.link AS country FROM creators JOIN citizens ON citizens.s = creators.link
    UNION
    FROM own_countries
    WHERE s NOT IN (SELECT s FROM creators) OR s IN (SELECT s FROM creators WHERE link NOT IN (SELECT s FROM citizens))
)
SELECT DISTINCT channel, continent_group
FROM (
    SELECT s AS channel, link AS entity
    FROM {{short_triples}}
    WHERE graph = 'local' AND p = 'owl#sameAs' AND starts_with(link, 'http://kb.example/entity/')
)
JOIN countries USING (entity)
JOIN kb ON kb.s = country AND kb.p = 'P30'
JOIN (
    SELECT 'Europe' AS continent_group, unnest(['Q46', 'Q458', 'Q27468']) AS continent
    UNION ALL SELECT 'America', unnest(['Q18', 'Q49', 'Q15', 'Q538'])
) ON kb.link = 'http://kb.example/entity/' || continent

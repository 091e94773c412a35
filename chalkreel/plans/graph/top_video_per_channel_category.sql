WITH facts AS (FROM {{typed_facts}} WHERE class = 'video'),
own AS (FROM {{short_triples}} WHERE graph = 'local'),
winners AS (
    SELECT s AS video, channel, category, views
    FROM (SELECT s, link AS channel FROM facts WHERE p = 'P123')
    JOIN (SELECT s, link AS category FROM facts WHERE p = 'P910') USING (s)
    JOIN (SELECT s, number AS views FROM facts WHERE p = 'P5436') USING (s)
    QUALIFY views = max(views) OVER (PARTITION BY channel, category)
)
SELECT DISTINCT continent_group, channel, category, video, title.o AS title, heading.o AS category_name,
       name.o AS channel_name, views
FROM winners
JOIN {{channel_continents}} USING (channel)
JOIN own title ON title.s = video AND title.p = 'P1476'
JOIN own heading ON heading.s = category AND heading.p = 'P1476'
JOIN own name ON name.s = channel AND name.p = 'schema#name'

WITH facts AS (FROM {{typed_facts}} WHERE class = 'video'),
records AS (
    SELECT publisher.link AS channel,
           max(fact.number) FILTER (fact.p = 'P5436') AS max_views,
           max(fact.number) FILTER (fact.p = 'P10649') AS max_likes
    FROM facts publisher JOIN facts fact USING (s)
    WHERE publisher.p = 'P123'
    GROUP BY ALL
)
SELECT DISTINCT channel, channel_name, o AS birth_date, max_views, max_likes, max_likes / nullif(max_views, 0) AS ratio
FROM {{channel_entities}}
JOIN records USING (channel)
JOIN {{short_triples}} ON s = entity AND p = 'P569' AND graph = 'kb' AND NOT o_is_iri
WHERE channel_name IS NOT NULL AND max_views IS NOT NULL AND max_likes IS NOT NULL

WITH facts AS (
    SELECT 'channel_' || id AS subject, fact.*
    FROM channels, LATERAL (VALUES
        ('rdf#type', 'http://kb.example/entity/Q17558136', true),
        ('schema#name', name, false),
        ('P2397', id, false),
        ('P3744', subscriber_count::VARCHAR, false),
        ('P407', language, false),
        ('P910', 'http://catalog.example/category_' || category_link, false)
    ) fact(property, o, o_is_iri)
    UNION ALL
    SELECT 'category_' || id, fact.*
    FROM categories, LATERAL (VALUES
        ('rdf#type', 'http://kb.example/entity/Q6421128', true),
        ('P1476', name, false)
    ) fact
    UNION ALL
    SELECT 'video_' || id, fact.*
    FROM videos, LATERAL (VALUES
        ('rdf#type', 'http://kb.example/entity/Q63412991', true),
        ('P1476', title_raw, false),
        ('P123', 'http://catalog.example/channel_' || id_channel, true),
        ('P910', 'http://catalog.example/category_' || id_category, true),
        ('P5436', view_count::VARCHAR, false),
        ('P10649', like_count::VARCHAR, false),
        ('P10651', comment_count::VARCHAR, false)
    ) fact
    UNION
    SELECT 'channel_' || id, p, link, true
    FROM channels JOIN {{short_triples}} ON s = 'http://catalog.example/channel_' || id
    WHERE graph = 'local' AND p IN ('owl#sameAs', 'schema#sameAs')
)
SELECT 'http://catalog.example/' || subject AS s,
       if(property LIKE 'P%', 'http://kb.example/prop/', 'http://vocab.example/') || property AS p,
       o,
       o_is_iri,
       if(property IN ('P3744', 'P5436', 'P10649', 'P10651'), 'http://vocab.example/xsd#integer', NULL) AS o_datatype
FROM facts
WHERE o IS NOT NULL

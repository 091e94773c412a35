WITH wanted AS (
    SELECT *, NULL::VARCHAR AS o_lang
    FROM (FROM {{export_catalog_graph}} UNION FROM {{export_comment_graph}})
    WHERE p NOT LIKE '%#sameAs' AND NOT (s ^@ 'http://catalog.example/channel_' AND p SIMILAR TO '.*/P(407|910)')
),
held AS (
    SELECT DISTINCT * EXCLUDE (graph) FROM triples WHERE graph = 'local'
),
managed AS (
    SELECT 'http://catalog.example/' || subject AS s,
           if(property LIKE 'P%', 'http://kb.example/prop/', 'http://vocab.example/') || property AS p
    FROM (
        SELECT 'channel_' || id, unnest(['rdf#type', 'schema#name', 'P2397', 'P3744']) FROM channels
        UNION ALL
        SELECT 'category_' || id, unnest(['rdf#type', 'P1476']) FROM categories
        UNION ALL
        SELECT 'video_' || id, unnest(['rdf#type', 'P1476', 'P123', 'P910', 'P5436', 'P10649', 'P10651']) FROM videos
        UNION ALL
        SELECT 'comment_' || id, unnest(['rdf#type', 'P1476', 'P1433', 'P577', 'P10649']) FROM video_comments
    ) facts(subject, property)
)
SELECT *, 'added' AS change FROM (FROM wanted EXCEPT FROM held)
UNION ALL
SELECT *, 'kept' FROM (FROM wanted INTERSECT FROM held)
UNION ALL
SELECT t.*, if(m.s IS NULL, 'kept', 'removed') FROM (FROM held EXCEPT FROM wanted) t LEFT JOIN managed m USING (s, p)

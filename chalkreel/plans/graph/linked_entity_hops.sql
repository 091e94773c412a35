WITH RECURSIVE reached(entity, hops, nearest_channel) USING KEY (entity) AS (
    SELECT o, 0, min(s)
    FROM triples
    WHERE graph = 'local' AND p = 'http://vocab.example/owl#sameAs' AND o_is_iri
    GROUP BY o
    UNION ALL
    SELECT o, min(hops) + 1, min(nearest_channel)
    FROM reached JOIN triples ON s = entity AND graph != 'local' AND o_is_iri
    WHERE o NOT IN (SELECT entity FROM recurring.reached)
    GROUP BY o
)
FROM reached

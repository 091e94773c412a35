SELECT 'http://catalog.example/comment_' || id AS s, fact.*
FROM video_comments, LATERAL (VALUES
    ('http://vocab.example/rdf#type', 'http://kb.example/entity/Q25345994', true, NULL),
    ('http://kb.example/prop/P1433', 'http://catalog.example/video_' || id_video, true, NULL),
    ('http://kb.example/prop/P1476', text, false, NULL),
    ('http://kb.example/prop/P577', published_at::VARCHAR, false, 'http://vocab.example/xsd#date'),
    ('http://kb.example/prop/P10649', like_count::VARCHAR, false, 'http://vocab.example/xsd#integer')
) fact(p, o, o_is_iri, o_datatype)
WHERE o IS NOT NULL

-- The distinct triples with short predicate names, and the object as a link, an English text or a number.
SELECT DISTINCT graph, s, o, o_is_iri,
       regexp_extract(p, '^http://(?:kb\.example/prop|vocab\.example)/(.*)$', 1) AS p,
       if(o_is_iri, o, NULL) AS link,
       if(NOT o_is_iri AND o_lang = 'en', o, NULL) AS english,
       if(NOT o_is_iri AND regexp_full_match(o, '[+-]?[0-9]{1,18}'), try_cast(o AS BIGINT), NULL) AS number
FROM triples

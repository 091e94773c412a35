-- The local triples of subjects typed as a channel or a video, with that class.
WITH own AS (FROM {{short_triples}} WHERE graph = 'local')
SELECT fact.*, if(typing.link = 'http://kb.example/entity/Q17558136', 'channel', 'video') AS class
FROM own fact JOIN own typing ON typing.s = fact.s AND typing.p = 'rdf#type'
WHERE typing.link IN ('http://kb.example/entity/Q17558136', 'http://kb.example/entity/Q63412991')
